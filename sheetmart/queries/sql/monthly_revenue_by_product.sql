SELECT date_trunc('month', date)::DATE AS month_start, product_category, revenue_model,
    count(*) AS fact_rows, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT user_id) AS buyers, sum(price_pkr) AS revenue_pkr
FROM facts JOIN products USING (product_category)
GROUP BY ALL
