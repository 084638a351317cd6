WITH counted AS (
    UNPIVOT (
        SELECT 'raw_ratings' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM raw_ratings
    ) ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE present
), counted_feed AS (
    UNPIVOT (
        SELECT 'rating_feed' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM rating_feed
    ) ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE present
)
SELECT table_name, column_name, n_rows, n_rows - present AS n_nulls,
       n_nulls / nullif(n_rows, 0) AS null_share
FROM (FROM counted UNION ALL FROM counted_feed)
