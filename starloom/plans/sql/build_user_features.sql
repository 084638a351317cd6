SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating_given,
       stddev_samp(rating) AS std_rating_given, min(rating) AS min_rating_given,
       max(rating) AS max_rating_given, min(date) AS first_rating_date,
       max(date) AS last_rating_date, max(date) - min(date) AS rating_span_days
FROM training
GROUP BY user_id
