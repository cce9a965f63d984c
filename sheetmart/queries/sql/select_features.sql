SELECT revenue_row_id, profile_row_id, session_duration_min, price_pkr FROM master
