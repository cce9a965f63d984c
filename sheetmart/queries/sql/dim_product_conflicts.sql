SELECT product_category, revenue_model, count(*) AS row_count,
    count(*) / sum(count(*)) OVER category AS share, min(revenue_row_id) AS first_row_id,
    min(revenue_row_id) IN (SELECT revenue_row_id FROM products) AS in_dimension
FROM purchases
GROUP BY product_category, revenue_model
WINDOW category AS (PARTITION BY product_category)
QUALIFY count(*) OVER category > 1
