WITH classified AS (
    SELECT table_name, movie_id, user_id,
           CASE WHEN user_mean IS NULL AND movie_mean IS NULL THEN 'both_new'
                WHEN user_mean IS NULL THEN 'new_user'
                WHEN movie_mean IS NULL THEN 'new_movie'
                ELSE 'known' END AS status,
           (movie_id, user_id) IN (SELECT (movie_id, user_id) FROM training) AS leaked
    FROM (
        SELECT 'probe_pairs' AS table_name, movie_id, user_id FROM probe_pairs
        UNION ALL SELECT 'qualifying_pairs', movie_id, user_id FROM qualifying_pairs
    )
    LEFT JOIN movie_means USING (movie_id) LEFT JOIN user_means USING (user_id)
)
SELECT table_name, status, count(movie_id) AS n_rows,
       count(DISTINCT (movie_id, user_id)) FILTER (movie_id IS NOT NULL) AS n_pairs,
       count(*) FILTER (leaked) AS n_leaked,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY table_name), 0) AS share
FROM (
    SELECT table_name, unnest(['known', 'new_user', 'new_movie', 'both_new']) AS status
    FROM (VALUES ('probe_pairs'), ('qualifying_pairs')) names (table_name)
)
LEFT JOIN classified USING (table_name, status)
GROUP BY table_name, status
