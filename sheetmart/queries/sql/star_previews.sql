SELECT table_name, line_no::INT AS line_no,
    * EXCLUDE (table_name, line_no, revenue_row_id, profile_row_id)
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY table_name ORDER BY revenue_row_id, profile_row_id) line_no
    FROM (
        SELECT 'fact' AS table_name, * FROM facts
        UNION ALL BY NAME SELECT 'dim_user' AS table_name, * FROM users
        UNION ALL BY NAME SELECT 'dim_product' AS table_name, * FROM products
    )
)
WHERE line_no <= 5
