WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n,
           count(DISTINCT user_id) OVER () AS everyone
    FROM (SELECT DISTINCT movie_id, user_id FROM clean WHERE rating >= 4)
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY n_both DESC, other_id)::INT AS list_rank,
       other_id, n_both, confidence, lift
FROM (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_both, count(*) / a.n AS confidence,
           count(*) * a.everyone / (a.n * b.n) AS lift
    FROM fans a JOIN fans b USING (user_id)
    WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n, a.everyone
)
WHERE n_both >= 5 AND lift > 1
QUALIFY list_rank <= 10
