SELECT date, count(*) FILTER (delay BETWEEN 0 AND 7) AS n_on_time,
       count(*) FILTER (delay > 7) AS n_late, count(*) FILTER (delay < 0) AS n_early,
       avg(rating) FILTER (delay BETWEEN 0 AND 7) AS mean_rating
FROM (SELECT *, received_date - date AS delay FROM messages)
GROUP BY date
