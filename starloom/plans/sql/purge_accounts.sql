WITH accounts AS (
    SELECT user_id
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, date) AS that_day FROM clean)
    GROUP BY user_id
    HAVING count(*) >= 20 AND min(rating) = max(rating) OR max(that_day) >= 30
)
SELECT movie_id, count(*) FILTER (NOT stays) AS n_removed, avg(rating) AS mean_before,
       count(*) FILTER (stays) AS n_ratings, avg(rating) FILTER (stays) AS mean_rating,
       stddev_samp(rating) FILTER (stays) AS std_rating,
       min(rating) FILTER (stays) AS min_rating, max(rating) FILTER (stays) AS max_rating,
       min(date) FILTER (stays) AS first_rating_date, max(date) FILTER (stays) AS last_rating_date
FROM (SELECT *, user_id NOT IN (FROM accounts) AS stays FROM training)
GROUP BY movie_id
HAVING n_removed > 0
