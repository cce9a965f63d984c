SELECT date_trunc('month', date)::DATE AS month_start, age_group,
    count(DISTINCT user_id) AS user_estimate
FROM purchases JOIN users USING (user_id)
GROUP BY age_group, ROLLUP (month_start)
