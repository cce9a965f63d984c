WITH ids AS (
    SELECT 'revenue_rows' AS source_table, row_id,
        try_cast(trunc(transaction_id) AS BIGINT) AS id,
        transaction_id IS NULL OR isnan(transaction_id) AS is_missing,
        transaction_id <> trunc(transaction_id) AS has_fraction
    FROM revenue_rows
    UNION ALL
    SELECT 'outlet_revenue', row_id,
        CASE WHEN regexp_full_match(transaction_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(transaction_id AS BIGINT) END,
        transaction_id IS NULL,
        false
    FROM outlet_revenue
)
SELECT source_table, row_id, id AS transaction_id,
    CASE WHEN is_missing THEN 'missing' WHEN id IS NULL THEN 'refused'
        WHEN has_fraction THEN 'truncated' ELSE 'exact' END AS outcome
FROM ids
