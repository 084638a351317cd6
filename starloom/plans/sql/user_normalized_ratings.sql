SELECT movie_id, user_id, date, rating, rating - avg(rating) OVER of_user AS centered,
       CASE WHEN min(rating) OVER of_user < max(rating) OVER of_user
            THEN centered / stddev_samp(rating) OVER of_user END AS z_score
FROM training
WINDOW of_user AS (PARTITION BY user_id)
