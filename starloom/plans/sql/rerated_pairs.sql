SELECT movie_id, user_id, count(*) AS n_ratings, min(date) AS first_date,
       arg_min(rating, date) AS first_rating, max(date) AS last_date,
       arg_max(rating, date) AS last_rating, count(*) FILTER (rating <> previous) AS n_changes,
       (movie_id, user_id) IN (SELECT (movie_id, user_id) FROM probe_pairs) AS in_probe
FROM (
    SELECT *, lag(rating) OVER (PARTITION BY movie_id, user_id ORDER BY date) AS previous FROM clean
)
GROUP BY movie_id, user_id
HAVING count(*) > 1
