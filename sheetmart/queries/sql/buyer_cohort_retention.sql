WITH dated AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM master
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
        count(DISTINCT user_id) AS active_users, sum(price_pkr) AS revenue_pkr
    FROM dated
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_users, active_users,
    active_users / cohort_users AS retention, revenue_pkr,
    sum(revenue_pkr) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_users
        AS cumulative_pkr_per_user
FROM months JOIN cohorts USING (cohort_month)
