SELECT age_group, region, revenue_model, count(*) AS fact_rows, count(DISTINCT user_id) AS buyers,
    sum(price_pkr) AS revenue_pkr, avg(session_duration_min) AS mean_duration_min
FROM facts JOIN users USING (user_id) JOIN products USING (product_category)
GROUP BY CUBE (age_group, region, revenue_model)
HAVING fact_rows > 0
