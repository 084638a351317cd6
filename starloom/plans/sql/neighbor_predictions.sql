WITH means AS (SELECT movie_id, avg(rating) AS mean FROM current_training GROUP BY ALL),
shifts AS (
    SELECT h.movie_id, h.user_id, h.date, count(*) AS found,
           sum(similarity * (given.rating - mean)) / sum(similarity) AS shift
    FROM holdout h
    JOIN pearson_neighbors USING (movie_id)
    JOIN current_training given ON given.movie_id = neighbor_id AND given.user_id = h.user_id
    JOIN means ON means.movie_id = neighbor_id
    GROUP BY ALL
)
SELECT movie_id, user_id, date, rating, coalesce(found, 0) AS n_neighbors,
       coalesce(mean, (SELECT avg(rating) FROM current_training)) + coalesce(shift, 0) AS prediction
FROM holdout LEFT JOIN means USING (movie_id) LEFT JOIN shifts USING (movie_id, user_id, date)
