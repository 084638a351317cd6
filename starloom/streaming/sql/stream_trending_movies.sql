SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT
           AS list_rank,
       movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT *, received_date - unnest(range(7))::INT AS window_start FROM messages)
GROUP BY window_start, movie_id
QUALIFY list_rank <= 10
