WITH edited_master AS (
    SELECT r.*, coalesce(p.row_id, -1) AS profile_row_id,
        coalesce(COLUMNS('age_group|gender|region|educational_board|primary_subject'), 'Unknown'),
        if(NOT isnan(session_duration_min), session_duration_min, 0) AS session_duration_min
    FROM edited_purchases r LEFT JOIN edited_profiles p USING (user_id)
),
states AS (
    SELECT 'before' AS state, * FROM master UNION ALL BY NAME
    SELECT 'after' AS state, * FROM edited_master
),
published AS (
    SELECT 'fact' AS table_name, state, [revenue_row_id, profile_row_id]::VARCHAR AS row_key,
        [date::VARCHAR, transaction_id::VARCHAR, (price_pkr + 0)::VARCHAR,
            (session_duration_min + 0)::VARCHAR, user_id::VARCHAR, product_category] AS content
    FROM states
    UNION ALL
    SELECT 'dim_user', state, user_id::VARCHAR,
        first([age_group, gender, region, educational_board, primary_subject]
            ORDER BY revenue_row_id, profile_row_id)
    FROM states
    GROUP BY state, user_id
    UNION ALL
    SELECT 'dim_product', state, product_category, first([revenue_model] ORDER BY revenue_row_id)
    FROM states
    GROUP BY state, product_category
),
fates AS (
    SELECT table_name, CASE WHEN count(DISTINCT content) = 2 THEN 'updated'
        WHEN count(*) = 2 THEN 'unchanged' ELSE min(state) END AS fate
    FROM published
    GROUP BY table_name, row_key
)
SELECT table_name, count(*) FILTER (fate = 'after') AS inserted,
    count(*) FILTER (fate = 'updated') AS updated, count(*) FILTER (fate = 'before') AS deleted,
    count(*) FILTER (fate = 'unchanged') AS unchanged
FROM (VALUES ('fact'), ('dim_user'), ('dim_product')) AS tables (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
