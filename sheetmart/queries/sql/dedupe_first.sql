SELECT * FROM user_profiles WHERE row_id IN (SELECT min(row_id) FROM user_profiles GROUP BY user_id)
