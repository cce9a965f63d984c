SELECT * EXCLUDE (revenue_row_id) FROM users
