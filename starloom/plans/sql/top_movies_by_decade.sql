SELECT decade,
       row_number() OVER (PARTITION BY decade ORDER BY round(score, 9) DESC, movie_id)::INT
           AS list_rank,
       movie_id, year, title, n_ratings, mean_rating, score
FROM (
    SELECT (floor(year / 10) * 10)::INT AS decade, movie_id, year, title, count(*) AS n_ratings,
           avg(rating) AS mean_rating,
           (sum(rating) + 25 * (SELECT avg(rating) FROM clean)) / (count(*) + 25) AS score
    FROM clean JOIN listed_movies USING (movie_id)
    WHERE year IS NOT NULL
    GROUP BY movie_id, year, title
)
QUALIFY list_rank <= 10
