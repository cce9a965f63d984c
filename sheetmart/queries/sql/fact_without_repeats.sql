SELECT * EXCLUDE (revenue_row_id, profile_row_id),
    count(*) OVER (PARTITION BY transaction_id) AS merged_rows
FROM facts
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY revenue_row_id, profile_row_id) = 1
