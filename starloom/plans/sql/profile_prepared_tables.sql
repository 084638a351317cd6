SELECT 'qualifying_pairs' AS table_name, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users, min(movie_id) AS min_movie_id,
       max(movie_id) AS max_movie_id, min(rating_date) AS first_date, max(rating_date) AS last_date,
       count(*) - count(movie_id) AS null_movie_ids, count(*) - count(user_id) AS null_user_ids,
       count(*) - count(rating_date) AS null_dates, NULL::BIGINT AS null_years,
       NULL::BIGINT AS null_titles
FROM qualifying_pairs
UNION ALL
SELECT 'probe_pairs', count(*), count(DISTINCT movie_id), count(DISTINCT user_id), min(movie_id),
       max(movie_id), NULL, NULL, count(*) - count(movie_id), count(*) - count(user_id), NULL, NULL,
       NULL
FROM probe_pairs
UNION ALL
SELECT 'movies', count(*), count(DISTINCT movie_id), NULL, min(movie_id), max(movie_id), NULL, NULL,
       count(*) - count(movie_id), NULL, NULL, count(*) - count(release_year),
       count(*) - count(title)
FROM movies
