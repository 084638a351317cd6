WITH counts AS (
    SELECT 'movie' AS side, movie_id AS id, count(*) AS n FROM clean GROUP BY ALL
    UNION ALL SELECT 'user', user_id, count(*) FROM clean GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY n DESC, id) AS place,
           count(*) OVER (PARTITION BY side) AS all_ids
    FROM counts
)
SELECT side, (10 * (place - 1) // all_ids + 1)::INT AS decile, count(*) AS n_ids,
       sum(n)::BIGINT AS n_ratings, min(n) AS min_ratings, max(n) AS max_ratings,
       sum(n) / (SELECT count(*) FROM clean) AS share,
       sum(sum(n)) OVER (PARTITION BY side ORDER BY decile) / (SELECT count(*) FROM clean)
           AS cumulative_share
FROM placed
GROUP BY side, decile
