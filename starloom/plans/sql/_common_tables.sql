-- Named intermediate tables that the other statements build on.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '$day') AND date_text NOT LIKE '0000%'
                THEN try_cast(date_text AS DATE) END AS date
    FROM raw_ratings
),
valid AS (
    SELECT * FROM dated
    WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5
      AND date IS NOT NULL
),
clean AS (
    SELECT movie_id, user_id, arg_min(rating, seq)::TINYINT AS rating, date FROM valid GROUP BY ALL
),
training AS (SELECT * FROM clean ANTI JOIN probe_pairs USING (movie_id, user_id)),
holdout AS (SELECT * FROM clean SEMI JOIN probe_pairs USING (movie_id, user_id)),
current_training AS (
    SELECT movie_id, user_id, arg_max(rating, date)::BIGINT AS rating FROM training GROUP BY ALL
),
training_mean AS (SELECT avg(rating) AS mean FROM training),
movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM training GROUP BY ALL),
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM training GROUP BY ALL),
listed_movies AS (
    SELECT movie_id, count(*) AS n_listed, min(release_year) AS year, min(title) AS title
    FROM movies GROUP BY ALL
),
pearson_neighbors AS (
    SELECT *, correlation * n_common / (n_common + 100) AS similarity,
           row_number() OVER (
               PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id
           )::INT AS list_rank
    FROM (
        SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
               corr(a.rating, b.rating) AS correlation
        FROM current_training a JOIN current_training b USING (user_id)
        WHERE a.movie_id <> b.movie_id
        GROUP BY ALL
        HAVING count(*) >= 10 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
    )
    WHERE round(similarity, 9) > 0
    QUALIFY list_rank <= 20
),

messages AS (
    SELECT DISTINCT feed_id, movie_id, user_id, rating::TINYINT AS rating, received_at,
           try_cast(date_text AS DATE) AS date,
           make_timestamp(epoch_us(received_at))::DATE AS received_date
    FROM rating_feed
    WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5
      AND regexp_full_match(date_text, '$day') AND date_text NOT LIKE '0000%'
      AND try_cast(date_text AS DATE) IS NOT NULL
),
clean_feed AS (
    SELECT * FROM messages
    QUALIFY feed_id = min(feed_id) OVER (PARTITION BY movie_id, user_id, date)
),
merged AS (
    SELECT *, 'stored' AS origin FROM clean
    UNION ALL
    SELECT movie_id, user_id, rating, date, 'feed'
    FROM clean_feed ANTI JOIN clean USING (movie_id, user_id, date)
),

block_lines AS (
    SELECT *, ends_with(line_text, ':') AS is_header
    FROM (
        SELECT layout, file_name, line_no,
               regexp_replace(line_text, '^$space+|$space+\z', '', 'g') AS line_text
        FROM (
            SELECT 'rating' AS layout, * FROM rating_lines
            UNION ALL SELECT 'probe', * FROM probe_lines
            UNION ALL SELECT 'qualifying', * FROM qualifying_lines
        )
    )
    WHERE line_text <> ''
),
keyed_lines AS (
    SELECT *,
           max(CASE WHEN is_header THEN {'file': file_name, 'line': line_no, 'text': line_text} END)
               OVER (
                   PARTITION BY layout, CASE WHEN layout <> 'rating' THEN file_name END
                   ORDER BY file_name, line_no
               ) AS header,
           CASE WHEN layout = 'probe' THEN [line_text] ELSE split(line_text, ',') END AS fields
    FROM block_lines
),
parsed_lines AS (
    SELECT *,
           try_cast(regexp_extract(left(header.text, -1), '$integer', 1) AS BIGINT) AS movie_id,
           try_cast(regexp_extract(fields[1], '$integer', 1) AS BIGINT) AS user_id,
           try_cast(regexp_extract(fields[2], '$integer', 1) AS BIGINT) AS rating,
           CASE WHEN regexp_full_match(fields[-1], '$day') AND fields[-1] NOT LIKE '0000%'
                THEN try_cast(fields[-1] AS DATE) END AS date,
           CASE WHEN is_header THEN CASE WHEN movie_id IS NULL THEN 'bad_header' END
                WHEN movie_id IS NULL THEN 'orphan'
                WHEN len(fields) <> CASE layout WHEN 'rating' THEN 3 WHEN 'probe' THEN 1 ELSE 2 END
                    THEN 'field_count'
                WHEN user_id IS NULL OR (layout = 'rating' AND rating IS NULL) THEN 'bad_integer'
                WHEN layout = 'qualifying' AND date IS NULL THEN 'bad_date'
           END AS reason
    FROM keyed_lines
),
sound_lines AS (SELECT * FROM parsed_lines WHERE NOT is_header AND reason IS NULL),
accepted_lines AS (
    SELECT * FROM sound_lines
    ANTI JOIN (SELECT * FROM parsed_lines WHERE reason IS NOT NULL) USING (layout, file_name)
),
flat_ratings AS (
    SELECT file_name, line_no, movie_id, user_id, rating, nullif(fields[3], '') AS date_text
    FROM sound_lines WHERE layout = 'rating'
),
delivered_ratings AS (
    SELECT movie_id, user_id, arg_min(rating, (file_name, line_no))::TINYINT AS rating, date
    FROM sound_lines
    WHERE layout = 'rating' AND rating BETWEEN 1 AND 5 AND date IS NOT NULL
    GROUP BY ALL
),
delivered_training AS (
    SELECT * FROM delivered_ratings
    ANTI JOIN (SELECT * FROM sound_lines WHERE layout = 'probe') USING (movie_id, user_id)
),
parsed_titles AS (
    SELECT file_name, line_no, line_text, split(line_text, ',') AS fields,
           try_cast(regexp_extract(fields[1], '$integer', 1) AS BIGINT) AS movie_id,
           CASE WHEN regexp_full_match(fields[2], '[0-9]+') THEN try_cast(fields[2] AS INT) END
               AS year,
           array_to_string(fields[3:], ',') AS title
    FROM (
        -- In Latin-1 each byte is its character's code point.
        SELECT file_name, line_no,
               regexp_replace(
                   array_to_string(
                       [chr(('0x' || code)::INT)
                        FOR code IN regexp_extract_all(hex(line_bytes), '..')],
                       ''
                   ),
                   '^$space+|$space+\z', '', 'g'
               ) AS line_text
        FROM title_lines
    )
    WHERE line_text <> ''
),
accepted_titles AS (
    SELECT file_name, line_no, movie_id, year, title FROM parsed_titles
    WINDOW file AS (PARTITION BY file_name)
    QUALIFY bool_and(len(fields) >= 3 AND movie_id IS NOT NULL) OVER file
        AND count(year) OVER file > 0
)
