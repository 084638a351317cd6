WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS place,
           split(text, ',') AS fields,
           try_cast(regexp_extract(fields[1], '$integer', 1) AS BIGINT) AS movie_id,
           try_cast(regexp_extract(fields[2], '$integer', 1) AS BIGINT) AS user_id,
           regexp_extract(
               fields[3], '^$space*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$space*\z', 1
           ) AS number
    FROM (
        SELECT file_name, line_no, regexp_replace(line_text, '^$space+|$space+\z', '', 'g') AS text
        FROM prediction_lines
    )
    WHERE text <> ''
),
asked AS (SELECT movie_id, user_id, row_number() OVER (ORDER BY seq) AS place FROM qualifying_pairs),
judged AS (
    SELECT p.*, text = 'movie_id,user_id,pred_rating' AS is_header,
           p.place > 0 AND len(fields) = 3 AND p.movie_id IS NOT NULL AND p.user_id IS NOT NULL
               AS has_pair,
           p.place > 0 AND NOT has_pair AS malformed,
           has_pair AND NOT coalesce(isfinite(try_cast(number AS DOUBLE)), false) AS bad_value,
           has_pair AND a.place IS NULL AS misplaced
    FROM placed p
    LEFT JOIN asked a ON p.place = a.place AND p.movie_id = a.movie_id AND p.user_id = a.user_id
),
files AS (SELECT DISTINCT file_name FROM prediction_lines),
balances AS (
    SELECT file_name, sum(n) AS surplus
    FROM (
        SELECT file_name, movie_id, user_id, 1 AS n FROM judged WHERE has_pair
        UNION ALL SELECT file_name, movie_id, user_id, -1 FROM files, asked
    )
    GROUP BY file_name, movie_id, user_id
),
totals AS (
    SELECT file_name, sum(greatest(-surplus, 0)) AS missing, sum(greatest(surplus, 0)) AS surplus
    FROM balances GROUP BY file_name
)
SELECT file_name, count(*) FILTER (place = 0 AND is_header) > 0 AS header_ok,
       count(*) FILTER (place > 0) AS n_rows, count(*) FILTER (malformed) AS n_malformed,
       count(*) FILTER (bad_value) AS n_bad_values, count(*) FILTER (misplaced) AS n_misplaced,
       coalesce(max(missing), 0)::BIGINT AS n_missing,
       coalesce(max(surplus), 0)::BIGINT AS n_surplus,
       min(line_no) FILTER (place = 0 AND NOT is_header OR malformed OR bad_value OR misplaced)
           AS first_fault_line,
       header_ok AND n_malformed + n_bad_values + n_misplaced + n_missing + n_surplus = 0 AS passed
FROM files LEFT JOIN judged USING (file_name) LEFT JOIN totals USING (file_name)
GROUP BY file_name
