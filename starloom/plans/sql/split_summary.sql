SELECT split_name, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(*) FILTER (rating = 1) AS n_1,
       count(*) FILTER (rating = 2) AS n_2, count(*) FILTER (rating = 3) AS n_3,
       count(*) FILTER (rating = 4) AS n_4, count(*) FILTER (rating = 5) AS n_5,
       avg(rating) AS mean_rating, min(date) AS first_date, max(date) AS last_date
FROM (VALUES ('all'), ('training'), ('holdout')) names (split_name)
LEFT JOIN (
    SELECT 'all' AS split_name, * FROM clean
    UNION ALL SELECT 'training', * FROM training
    UNION ALL SELECT 'holdout', * FROM holdout
) USING (split_name)
GROUP BY split_name
