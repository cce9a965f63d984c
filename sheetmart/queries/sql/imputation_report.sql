WITH joined AS (
    SELECT p.row_id IS NULL AS lacks_profile,
        CASE WHEN price_pkr = 0 THEN 'Unknown' WHEN NOT isnan(price_pkr) THEN 'known' END price_pkr,
        CASE WHEN session_duration_min = 0 THEN 'Unknown'
            WHEN NOT isnan(session_duration_min) THEN 'known' END AS session_duration_min,
        product_category, revenue_model, payment_status,
        age_group, gender, region, educational_board, primary_subject, feature_usage
    FROM marked r LEFT JOIN user_profiles p ON r.user_id = p.user_id
    WHERE is_kept
),
cells AS (
    FROM joined UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (lacks_profile)))
),
listed (column_name, from_profile) AS (
    VALUES ('price_pkr', false), ('product_category', false), ('revenue_model', false),
        ('payment_status', false), ('session_duration_min', true), ('age_group', true),
        ('gender', true), ('region', true), ('educational_board', true),
        ('primary_subject', true), ('feature_usage', true)
)
SELECT column_name, count(lacks_profile) AS master_rows,
    count(lacks_profile) FILTER (value IS NULL AND NOT (from_profile AND lacks_profile))
        AS missing_in_source,
    count(*) FILTER (from_profile AND lacks_profile) AS no_profile,
    count(*) FILTER (value = 'Unknown') AS already_default,
    (missing_in_source + no_profile) / nullif(master_rows, 0) AS filled_share
FROM listed LEFT JOIN cells USING (column_name)
GROUP BY column_name
