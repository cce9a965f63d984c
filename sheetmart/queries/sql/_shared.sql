-- Definitions that the other statements build on.
WITH marked AS (
    SELECT *,
        coalesce(NOT isnan(transaction_id), false) AND user_id IS NOT NULL AND date IS NOT NULL
            AS is_kept,
        if(NOT isnan(price_pkr), price_pkr, 0) AS filled_price
    FROM revenue_rows
),
purchases AS (
    SELECT row_id AS revenue_row_id, trunc(transaction_id)::BIGINT AS transaction_id, user_id, date,
        filled_price AS price_pkr,
        coalesce(product_category, 'Unknown') AS product_category,
        coalesce(revenue_model, 'Unknown') AS revenue_model,
        coalesce(payment_status, 'Unknown') AS payment_status
    FROM marked
    WHERE is_kept
),
master AS (
    SELECT revenue_row_id, coalesce(p.row_id, -1) AS profile_row_id, r.* EXCLUDE (revenue_row_id),
        coalesce(age_group, 'Unknown') AS age_group,
        coalesce(gender, 'Unknown') AS gender,
        coalesce(region, 'Unknown') AS region,
        coalesce(educational_board, 'Unknown') AS educational_board,
        coalesce(primary_subject, 'Unknown') AS primary_subject,
        coalesce(feature_usage, 'Unknown') AS feature_usage,
        if(NOT isnan(session_duration_min), session_duration_min, 0) AS session_duration_min
    FROM purchases r LEFT JOIN user_profiles p ON r.user_id = p.user_id
),
facts AS (
    SELECT revenue_row_id, profile_row_id,
        date, transaction_id, price_pkr, session_duration_min, user_id, product_category
    FROM master
),
users AS (
    SELECT revenue_row_id, user_id, age_group, gender, region, educational_board, primary_subject
    FROM master
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY revenue_row_id, profile_row_id) = 1
),
products AS (
    SELECT revenue_row_id, product_category, revenue_model
    FROM purchases
    QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY revenue_row_id) = 1
),
suffixed_revenue AS (
    SELECT * RENAME (row_id AS row_id_revenue, user_id AS user_id_revenue,
        remarks AS remarks_revenue, loaded_at AS loaded_at_revenue)
    FROM revenue_rows
),
suffixed_profiles AS (
    SELECT * RENAME (row_id AS row_id_user, user_id AS user_id_user,
        remarks AS remarks_user, loaded_at AS loaded_at_user)
    FROM user_profiles
),
edited_revenue AS (
    FROM (FROM revenue_rows UNION ALL BY NAME FROM revenue_updates)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC NULLS LAST) = 1
),
edited_profiles AS (
    FROM (FROM user_profiles UNION ALL BY NAME FROM profile_updates)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY update_id DESC NULLS LAST) = 1
),
edited_purchases AS (
    SELECT row_id AS revenue_row_id, date, trunc(transaction_id)::BIGINT AS transaction_id,
        if(NOT isnan(price_pkr), price_pkr, 0) AS price_pkr, user_id,
        coalesce(product_category, 'Unknown') AS product_category,
        coalesce(revenue_model, 'Unknown') AS revenue_model, update_id
    FROM edited_revenue
    WHERE NOT isnan(transaction_id) AND user_id IS NOT NULL AND date IS NOT NULL
)
