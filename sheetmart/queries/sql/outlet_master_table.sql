SELECT o.row_id AS revenue_row_id, coalesce(p.row_id, -1) AS profile_row_id,
    try_cast(transaction_id AS BIGINT) AS transaction_id, o.user_id, date,
    if(NOT isnan(price_pkr), price_pkr, 0) AS price_pkr,
    coalesce(product_category, 'Unknown') AS product_category,
    coalesce(revenue_model, 'Unknown') AS revenue_model,
    coalesce(payment_status::VARCHAR, 'Unknown') AS payment_status,
    coalesce(age_group, 'Unknown') AS age_group,
    coalesce(gender, 'Unknown') AS gender,
    coalesce(o.region, 'Unknown') AS region,
    coalesce(educational_board, 'Unknown') AS educational_board,
    coalesce(primary_subject, 'Unknown') AS primary_subject,
    coalesce(feature_usage, 'Unknown') AS feature_usage,
    if(NOT isnan(o.session_duration_min), o.session_duration_min, 0) AS session_duration_min
FROM outlet_revenue o LEFT JOIN user_profiles p ON o.user_id = p.user_id
WHERE o.user_id IS NOT NULL AND date IS NOT NULL
    AND regexp_full_match(o.transaction_id, ' *[+-]?[0-9]+ *')
    AND try_cast(o.transaction_id AS BIGINT) IS NOT NULL
