SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS fact_rows,
    sum(price_pkr) AS revenue_pkr, sum(session_duration_min) AS duration_total_min,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (age_group = 'Unknown') AS unknown_age_buyers,
    count(*) FILTER (revenue_model = 'Unknown') AS unknown_model_rows
FROM facts JOIN users USING (user_id) JOIN products USING (product_category)
GROUP BY month_start
