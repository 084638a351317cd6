SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (rating = 1) AS n_1,
       count(*) FILTER (rating = 2) AS n_2, count(*) FILTER (rating = 3) AS n_3,
       count(*) FILTER (rating = 4) AS n_4, count(*) FILTER (rating = 5) AS n_5,
       median(rating::DOUBLE) AS median_rating, (n_4 + n_5) / n_ratings AS liked_share
FROM clean
GROUP BY movie_id
