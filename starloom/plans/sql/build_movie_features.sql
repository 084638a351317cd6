SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       stddev_samp(rating) AS std_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       min(date) AS first_rating_date, max(date) AS last_rating_date
FROM training
GROUP BY movie_id
