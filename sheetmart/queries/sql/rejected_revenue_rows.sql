SELECT row_id,
    list_filter([
        CASE WHEN transaction_id IS NULL OR isnan(transaction_id) THEN 'transaction_id' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN date IS NULL THEN 'date' END
    ], lambda name: name IS NOT NULL) AS missing_keys,
    transaction_id, user_id, date, price_pkr, product_category, loaded_at
FROM marked
WHERE NOT is_kept
