WITH complete AS (
    SELECT * FROM raw_ratings
    WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL
      AND date_text IS NOT NULL
),
stages (stage_no, stage, n_rows, n_users, n_movies) AS (
    SELECT 0, 'input', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM raw_ratings
    UNION ALL
    SELECT 1, 'complete', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM complete
    UNION ALL
    SELECT 2, 'in_range', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM complete
    WHERE rating BETWEEN 1 AND 5
    UNION ALL
    SELECT 3, 'valid_date', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM valid
    UNION ALL
    SELECT 4, 'deduplicated', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM clean
)
SELECT stage_no, stage, n_rows,
       coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed, n_users, n_movies
FROM stages
