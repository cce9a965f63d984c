SELECT * EXCLUDE (user_id_user)
FROM suffixed_revenue LEFT JOIN suffixed_profiles ON user_id_revenue = user_id_user
