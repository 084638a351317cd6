SELECT (year(date) - year)::INT AS age_years, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS std_rating
FROM clean JOIN listed_movies USING (movie_id)
WHERE year IS NOT NULL
GROUP BY age_years
