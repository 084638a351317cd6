WITH monthly AS (SELECT movie_id, rating, date_trunc('month', date)::DATE AS month FROM clean)
SELECT movie_id, month_start, count(*) FILTER (month = month_start) AS n_ratings,
       avg(rating) FILTER (month = month_start) AS mean_rating,
       avg(rating) FILTER (date_diff('month', month, month_start) <= 2) AS recent_mean,
       count(*) AS n_to_date, avg(rating) AS mean_to_date
FROM (SELECT DISTINCT movie_id, month AS month_start FROM monthly) JOIN monthly USING (movie_id)
WHERE month <= month_start
GROUP BY movie_id, month_start
