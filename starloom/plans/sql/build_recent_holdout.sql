SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_date DESC, movie_id) AS recency
FROM (SELECT movie_id, user_id, max(date) AS last_date FROM clean GROUP BY ALL)
QUALIFY recency <= count(*) OVER (PARTITION BY user_id) // 5
