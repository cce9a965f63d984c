SELECT * EXCLUDE (user_id_user) RENAME (
    user_id_revenue AS user_id, row_id_revenue AS revenue_row_id, row_id_user AS profile_row_id
)
FROM suffixed_revenue LEFT JOIN suffixed_profiles ON user_id_revenue = user_id_user
