SELECT day.movie_id, day.date, n_ratings, mean_rating, count(earlier.rating) AS n_before,
       avg(earlier.rating) AS mean_before
FROM (
    SELECT movie_id, date, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM clean GROUP BY ALL HAVING count(*) >= 10
) AS day
LEFT JOIN clean earlier
    ON earlier.movie_id = day.movie_id AND day.date - earlier.date BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4
HAVING n_ratings > n_before
