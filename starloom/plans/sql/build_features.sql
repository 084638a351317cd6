SELECT 'movie_features' AS table_name, count(*) AS n_rows, count(*) AS n_movies,
       NULL::BIGINT AS n_users
FROM movie_means
UNION ALL
SELECT 'user_features', count(*), NULL, count(*) FROM user_means
