SELECT facts.* EXCLUDE (revenue_row_id, profile_row_id),
    age_group, gender, region, educational_board, primary_subject, revenue_model
FROM facts JOIN users USING (user_id) JOIN products USING (product_category)
