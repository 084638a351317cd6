SELECT * FROM accepted_titles
