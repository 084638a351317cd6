SELECT file_name, line_no, movie_id, user_id FROM accepted_lines WHERE layout = 'probe'
