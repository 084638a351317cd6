WITH recent AS (
    SELECT movie_id, user_id
    FROM (SELECT movie_id, user_id, max(date) AS last_date FROM clean GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_date DESC, movie_id)
        <= count(*) OVER (PARTITION BY user_id) // 5
)
SELECT movie_id, user_id, date, rating, 'removed' AS outcome
FROM training SEMI JOIN recent USING (movie_id, user_id)
UNION ALL
SELECT movie_id, user_id, date, rating, 'restored'
FROM holdout ANTI JOIN recent USING (movie_id, user_id)
