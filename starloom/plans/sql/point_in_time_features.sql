SELECT movie_id, user_id, date, rating, count(*) OVER of_movie AS movie_n_before,
       avg(rating) OVER of_movie AS movie_mean_before, count(*) OVER of_user AS user_n_before,
       avg(rating) OVER of_user AS user_mean_before,
       date - max(date) OVER of_user AS days_since_previous
FROM clean
WINDOW of_movie AS (PARTITION BY movie_id ORDER BY date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       of_user AS (PARTITION BY user_id ORDER BY date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
