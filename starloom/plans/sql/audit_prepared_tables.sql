-- Preparation rules out most violations. These are the ones that a delivery can bring with it.
WITH pairs AS (SELECT movie_id, user_id FROM accepted_lines WHERE layout = 'probe'),
requests AS (SELECT movie_id, user_id FROM accepted_lines WHERE layout = 'qualifying'),
found (check_name, table_name) AS (
    SELECT 'key_unique', 'ratings_full' FROM delivered_ratings
    GROUP BY movie_id, user_id HAVING count(*) > 1
    UNION ALL SELECT 'key_unique', 'ratings_train_no_probe' FROM delivered_training
    GROUP BY movie_id, user_id HAVING count(*) > 1
    UNION ALL SELECT 'key_unique', 'probe_pairs' FROM pairs
    GROUP BY movie_id, user_id HAVING count(*) > 1
    UNION ALL SELECT 'key_unique', 'qualifying_to_predict' FROM requests
    GROUP BY movie_id, user_id HAVING count(*) > 1
    UNION ALL SELECT 'key_unique', 'movies' FROM accepted_titles
    GROUP BY movie_id HAVING count(*) > 1
    UNION ALL SELECT 'any_year_present', 'movies' FROM accepted_titles HAVING count(year) = 0
    UNION ALL SELECT 'in_catalog', 'ratings_full'
    FROM delivered_ratings ANTI JOIN accepted_titles USING (movie_id)
    UNION ALL SELECT 'in_catalog', 'qualifying_to_predict'
    FROM requests ANTI JOIN accepted_titles USING (movie_id)
    UNION ALL SELECT 'all_matched', 'probe_pairs'
    FROM pairs ANTI JOIN delivered_ratings USING (movie_id, user_id)
    UNION ALL SELECT 'not_in_training', 'qualifying_to_predict'
    FROM requests SEMI JOIN delivered_training USING (movie_id, user_id)
    UNION ALL SELECT 'split_complete', 'ratings_full'
    FROM delivered_ratings
    ANTI JOIN delivered_training USING (movie_id, user_id)
    ANTI JOIN (
        SELECT movie_id, user_id FROM delivered_ratings JOIN pairs USING (movie_id, user_id)
        GROUP BY ALL HAVING count(*) = 1
    ) USING (movie_id, user_id)
),
checked (table_name, own_checks) AS (
    VALUES ('ratings_full', ['rating_in_range', 'in_catalog', 'split_complete']),
           ('movies', ['any_year_present']),
           ('probe_pairs', ['all_matched']),
           ('qualifying_to_predict', ['in_catalog', 'not_in_training']),
           ('ratings_train_no_probe', ['rating_in_range']),
           ('probe_ratings', ['rating_in_range', 'not_in_training']),
           ('movie_features', ['matches_training']),
           ('user_features', ['matches_training'])
)
SELECT check_name, table_name, count(found.check_name) AS violations, violations = 0 AS passed
FROM (SELECT unnest(own_checks || ['not_null', 'key_unique']) AS check_name, table_name FROM checked)
LEFT JOIN found USING (check_name, table_name)
GROUP BY check_name, table_name
