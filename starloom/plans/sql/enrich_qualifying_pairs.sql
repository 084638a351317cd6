SELECT seq, movie_id, user_id, coalesce(movie_n, 0) AS movie_n, movie_mean, movie_std,
       coalesce(user_n, 0) AS user_n, user_mean, user_std,
       rating_date - user_first AS days_since_first, year, title
FROM qualifying_pairs
LEFT JOIN (
    SELECT movie_id, count(*) AS movie_n, avg(rating) AS movie_mean,
           stddev_samp(rating) AS movie_std
    FROM training GROUP BY ALL
) USING (movie_id)
LEFT JOIN (
    SELECT user_id, count(*) AS user_n, avg(rating) AS user_mean, stddev_samp(rating) AS user_std,
           min(date) AS user_first
    FROM training GROUP BY ALL
) USING (user_id)
LEFT JOIN listed_movies USING (movie_id)
