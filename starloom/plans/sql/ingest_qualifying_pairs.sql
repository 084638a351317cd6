SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, movie_id, user_id, date
FROM accepted_lines
WHERE layout = 'qualifying'
