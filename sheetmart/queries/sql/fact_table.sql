SELECT * EXCLUDE (revenue_row_id, profile_row_id) FROM facts
