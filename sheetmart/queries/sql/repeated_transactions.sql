SELECT transaction_id, count(*) AS entries,
    min(revenue_row_id) AS first_row_id, max(revenue_row_id) AS last_row_id,
    list_filter([
        CASE WHEN count(DISTINCT user_id) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT date) > 1 THEN 'date' END,
        CASE WHEN count(DISTINCT price_pkr) > 1 THEN 'price_pkr' END,
        CASE WHEN count(DISTINCT product_category) > 1 THEN 'product_category' END,
        CASE WHEN count(DISTINCT revenue_model) > 1 THEN 'revenue_model' END,
        CASE WHEN count(DISTINCT payment_status) > 1 THEN 'payment_status' END
    ], lambda name: name IS NOT NULL) AS differing_columns
FROM purchases
GROUP BY transaction_id
HAVING entries > 1
