SELECT row_id, * EXCLUDE (row_id, remarks, loaded_at),
    coalesce(NOT isnan(transaction_id), false) AND user_id IS NOT NULL AND date IS NOT NULL is_kept,
    count(DISTINCT update_id) OVER (PARTITION BY row_id) AS versions
FROM revenue_updates
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC) = 1
