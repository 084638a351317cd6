SELECT received_date, count(*) AS n_ratings,
       count(*) FILTER (movie_mean IS NULL OR user_mean IS NULL) AS n_cold,
       avg(rating) AS mean_rating, avg(expected) AS mean_expected,
       sqrt(avg((rating - expected) ** 2)) AS rmse
FROM (
    SELECT *, coalesce(movie_mean, (FROM training_mean)) AS expected
    FROM messages LEFT JOIN movie_means USING (movie_id) LEFT JOIN user_means USING (user_id)
)
GROUP BY received_date
