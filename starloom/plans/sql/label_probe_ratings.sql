SELECT movie_id, user_id, n_listed, count(clean.rating) AS n_matches,
       CASE WHEN n_listed > 1 THEN 'repeated' WHEN n_matches > 1 THEN 'ambiguous'
            WHEN n_matches = 0 THEN 'unmatched' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN max(clean.rating) END AS rating,
       CASE WHEN status = 'ok' THEN max(clean.date) END AS date
FROM (SELECT movie_id, user_id, count(*) AS n_listed FROM probe_pairs GROUP BY ALL)
LEFT JOIN clean USING (movie_id, user_id)
GROUP BY movie_id, user_id, n_listed
