SELECT *,
       CASE WHEN n_listed = 0 THEN 'unlisted' WHEN n_listed > 1 THEN 'repeated'
            WHEN n_ratings = 0 THEN 'unrated' ELSE 'ok' END AS status
FROM (
    SELECT movie_id, coalesce(max(n_listed), 0) AS n_listed, count(rating) AS n_ratings,
           count(*) FILTER (year(date) < year) AS n_before_release
    FROM listed_movies FULL JOIN clean USING (movie_id)
    GROUP BY movie_id
)
