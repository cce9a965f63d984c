FROM suffixed_revenue LEFT JOIN suffixed_profiles
    ON user_id_revenue IS NOT DISTINCT FROM user_id_user
