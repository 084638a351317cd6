SELECT *,
       CASE WHEN movie_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY movie_id ORDER BY file_name, line_no)
       END AS occurrence
FROM (
    SELECT header.file AS file_name, header.line AS line_no, movie_id,
           count(*) FILTER (NOT is_header) AS n_lines,
           count(DISTINCT lines.file_name) FILTER (NOT is_header) AS n_files
    FROM parsed_lines lines
    WHERE layout = 'rating' AND header IS NOT NULL
    GROUP BY 1, 2, 3
)
