SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       first(date ORDER BY that_day DESC, date) AS peak_date, max(that_day) AS peak_ratings,
       count(*) >= 20 AND min(rating) = max(rating) AS is_constant, max(that_day) >= 30 AS is_bulk
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, date) AS that_day FROM clean)
GROUP BY user_id
HAVING is_constant OR is_bulk
