SELECT movie_id, user_id, rating, date,
       CASE WHEN NOT from_feed THEN 'kept'
            WHEN bool_and(from_feed) OVER (PARTITION BY movie_id, user_id) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (
    SELECT movie_id, user_id, rating, date, false AS from_feed FROM clean
    UNION ALL SELECT movie_id, user_id, rating, date, true FROM clean_feed
)
QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY date DESC, from_feed) = 1
