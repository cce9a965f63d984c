SELECT product_category, payment_status, count(*) AS fact_rows, sum(price_pkr) AS revenue_pkr,
    count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS row_share
FROM master
GROUP BY product_category, payment_status
