WITH compared AS (
    SELECT seq, min(seq) OVER same AS kept_seq, arg_min(rating, seq) OVER same AS kept_rating
    FROM valid WINDOW same AS (PARTITION BY movie_id, user_id, date)
)
SELECT seq, movie_id, user_id, rating, date_text,
       CASE WHEN movie_id IS NULL OR user_id IS NULL OR rating IS NULL OR date_text IS NULL
                THEN 'incomplete'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
            WHEN date IS NULL THEN 'bad_date'
            WHEN rating = kept_rating THEN 'duplicate'
            ELSE 'conflict' END AS reason,
       kept_seq
FROM dated LEFT JOIN compared USING (seq)
WHERE seq IS DISTINCT FROM kept_seq
