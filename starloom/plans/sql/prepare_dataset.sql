WITH pairs AS (SELECT movie_id, user_id FROM accepted_lines WHERE layout = 'probe'),
labelled AS (
    SELECT movie_id, user_id, max(rating) AS rating
    FROM delivered_ratings JOIN pairs USING (movie_id, user_id)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT 'ratings_full' AS table_name, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users, coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM delivered_ratings
UNION ALL
SELECT 'movies', count(*), count(DISTINCT movie_id), NULL, NULL FROM accepted_titles
UNION ALL
SELECT 'probe_pairs', count(*), count(DISTINCT movie_id), count(DISTINCT user_id), NULL FROM pairs
UNION ALL
SELECT 'qualifying_to_predict', count(*), count(DISTINCT movie_id), count(DISTINCT user_id), NULL
FROM accepted_lines WHERE layout = 'qualifying'
UNION ALL
SELECT 'ratings_train_no_probe', count(*), count(DISTINCT movie_id), count(DISTINCT user_id),
       coalesce(sum(rating), 0)::BIGINT
FROM delivered_training
UNION ALL
SELECT 'probe_ratings', count(*), count(DISTINCT movie_id), count(DISTINCT user_id),
       coalesce(sum(rating), 0)::BIGINT
FROM labelled
UNION ALL
SELECT 'movie_features', count(DISTINCT movie_id), count(DISTINCT movie_id), NULL, NULL
FROM delivered_training
UNION ALL
SELECT 'user_features', count(DISTINCT user_id), NULL, count(DISTINCT user_id), NULL
FROM delivered_training
