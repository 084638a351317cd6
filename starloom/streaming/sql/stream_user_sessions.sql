WITH gaps AS (
    SELECT *,
           epoch_us(received_at)
               - lag(epoch_us(received_at)) OVER (PARTITION BY user_id ORDER BY received_at) AS gap
    FROM messages
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > 30 * 60 * 1e6) OVER (PARTITION BY user_id ORDER BY received_at)
               AS sitting
    FROM gaps
)
SELECT user_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM numbered
GROUP BY user_id, sitting
