SELECT row_number() OVER (ORDER BY seq) - 1 AS row_id, movie_id, user_id,
       coalesce(movie_mean, (FROM training_mean)) AS pred_rating
FROM qualifying_pairs LEFT JOIN movie_means USING (movie_id)
