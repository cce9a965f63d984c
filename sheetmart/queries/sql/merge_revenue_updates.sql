SELECT revenue_row_id, coalesce(p.row_id, -1) AS profile_row_id, date, transaction_id, price_pkr,
    if(NOT isnan(session_duration_min), session_duration_min, 0) AS session_duration_min,
    user_id, product_category, update_id
FROM edited_purchases LEFT JOIN user_profiles p USING (user_id)
