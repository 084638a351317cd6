WITH chart AS (
    SELECT *, row_number() OVER (ORDER BY n_raters DESC, movie_id) AS place
    FROM (SELECT movie_id, count(DISTINCT user_id) AS n_raters FROM training GROUP BY ALL)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS list_rank, movie_id,
       n_raters
FROM (SELECT user_id, unnest(generate_series(1, count(*) + 10)) AS place FROM training GROUP BY 1)
JOIN chart USING (place)
ANTI JOIN training USING (movie_id, user_id)
QUALIFY list_rank <= 10
