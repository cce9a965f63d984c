SELECT o.*, p.* EXCLUDE (row_id, user_id, region, session_duration_min)
FROM outlet_revenue o LEFT JOIN user_profiles p ON o.user_id = p.user_id
