WITH predicted AS (
    SELECT rating, (FROM training_mean) AS overall, movie_mean, user_mean
    FROM holdout LEFT JOIN movie_means USING (movie_id) LEFT JOIN user_means USING (user_id)
),
errors AS (
    SELECT 'global_mean' AS predictor, rating, rating - overall AS miss FROM predicted
    UNION ALL SELECT 'movie_mean', rating, rating - coalesce(movie_mean, overall) FROM predicted
    UNION ALL SELECT 'user_mean', rating, rating - coalesce(user_mean, overall) FROM predicted
    UNION ALL
    SELECT 'additive', rating,
           rating - (coalesce(movie_mean, overall) + coalesce(user_mean, overall) - overall)
    FROM predicted
)
SELECT predictor, count(rating) AS n_ratings, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (VALUES ('global_mean'), ('movie_mean'), ('user_mean'), ('additive')) names (predictor)
LEFT JOIN errors USING (predictor)
GROUP BY predictor
