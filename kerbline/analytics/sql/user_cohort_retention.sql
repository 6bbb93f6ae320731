WITH cohorts AS (
    SELECT user_id, cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT user_id, date_trunc('month', min(creation_date)) AS cohort
        FROM users
        WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
        GROUP BY user_id
    )
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, started)::INT AS month_index,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) / cohort_size AS retention,
    coalesce(sum(amount), 0) AS revenue
FROM facts JOIN cohorts USING (user_id)
WHERE started >= cohort
GROUP BY cohort_month, month_index, cohort_size
