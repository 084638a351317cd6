WITH faulty AS (
    SELECT layout, file_name, line_no, line_text, reason FROM parsed_lines
    WHERE layout <> 'rating' AND reason IS NOT NULL
    UNION ALL
    SELECT 'catalog', file_name, line_no, line_text,
           CASE WHEN movie_id IS NULL THEN 'bad_integer' ELSE 'field_count' END
    FROM parsed_titles WHERE movie_id IS NULL OR len(fields) < 3
)
SELECT layout, file_name, min(line_no) AS line_no, arg_min(line_text, line_no) AS line_text,
       arg_min(reason, line_no) AS reason, count(*) AS n_faults
FROM faulty GROUP BY layout, file_name
UNION ALL
SELECT DISTINCT 'catalog', file_name, NULL, NULL, 'no_year', 0 FROM title_lines
WHERE file_name NOT IN (SELECT file_name FROM faulty WHERE layout = 'catalog')
  AND file_name NOT IN (SELECT file_name FROM parsed_titles WHERE year IS NOT NULL)
