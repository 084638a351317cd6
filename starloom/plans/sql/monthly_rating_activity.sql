SELECT month_start, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) FILTER (date = joined) AS n_new_users,
       sum(n_new_users) OVER (ORDER BY month_start)::BIGINT AS users_to_date
FROM (
    SELECT *, date_trunc('month', date)::DATE AS month_start,
           min(date) OVER (PARTITION BY user_id) AS joined
    FROM clean
)
GROUP BY month_start
