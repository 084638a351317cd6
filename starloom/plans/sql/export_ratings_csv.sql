SELECT row_number() OVER (ORDER BY seq) - 1 AS row_id, movie_id, user_id, rating,
       nullif(date_text, '') AS date_text
FROM raw_ratings
