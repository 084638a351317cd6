WITH records AS (
    SELECT file_name, line_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT *, regexp_replace(line_text, '^$space+|$space+\z', '', 'g') AS text FROM csv_lines)
    WHERE text <> ''
),
named AS (
    SELECT *, first_value(fields) OVER file AS names FROM records
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
)
SELECT file_name, line_no,
       try_cast(regexp_extract(fields[list_position(names, 'movie_id')], '$integer', 1) AS BIGINT)
           AS movie_id,
       try_cast(regexp_extract(fields[list_position(names, 'user_id')], '$integer', 1) AS BIGINT)
           AS user_id,
       try_cast(regexp_extract(fields[list_position(names, 'rating')], '$integer', 1) AS BIGINT)
           AS rating,
       nullif(fields[list_position(names, 'date')], '') AS date_text
FROM named
