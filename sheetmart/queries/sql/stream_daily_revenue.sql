SELECT m.date::DATE AS purchase_day, m.product_category, count(*) AS fact_rows,
    sum(m.price_pkr) AS revenue_pkr,
    count(*) FILTER (loaded_at::DATE - m.date::DATE >= 2) AS late_rows
FROM master m JOIN revenue_rows ON revenue_row_id = row_id
GROUP BY ALL
