SELECT *, violations = 0 AS passed
FROM (
    SELECT 'ratings_not_null' AS check_name, count(*) AS violations FROM raw_ratings
    WHERE movie_id IS NULL OR user_id IS NULL OR rating IS NULL OR date_text IS NULL
    UNION ALL
    SELECT 'rating_in_range', count(*) FROM raw_ratings
    WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'rating_pairs_unique', count(*)
    FROM (SELECT 1 FROM clean GROUP BY movie_id, user_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'probe_pairs_unique', count(*)
    FROM (SELECT 1 FROM probe_pairs GROUP BY movie_id, user_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'probe_all_matched', count(*) FROM probe_pairs ANTI JOIN clean USING (movie_id, user_id)
    UNION ALL
    SELECT 'any_year_present', (count(release_year) = 0)::BIGINT FROM movies
)
