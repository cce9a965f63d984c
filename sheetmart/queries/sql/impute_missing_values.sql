SELECT * REPLACE (
    if(NOT isnan(price_pkr), price_pkr, 0) AS price_pkr,
    if(NOT isnan(session_duration_min), session_duration_min, 0) AS session_duration_min,
    coalesce(product_category, 'Unknown') AS product_category,
    coalesce(revenue_model, 'Unknown') AS revenue_model,
    coalesce(payment_status::VARCHAR, 'Unknown') AS payment_status,
    coalesce(region, 'Unknown') AS region
)
FROM outlet_revenue
