SELECT product_category, first(revenue_model ORDER BY revenue_row_id) AS revenue_model,
    min(revenue_row_id) AS first_row_id, count(*) AS row_count
FROM purchases
GROUP BY product_category
