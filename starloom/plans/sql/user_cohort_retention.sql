WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT user_id, date_trunc('month', min(date))::DATE AS cohort_month FROM clean GROUP BY 1
    )
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
       count(DISTINCT user_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM clean JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
