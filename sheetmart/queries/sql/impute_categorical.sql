SELECT * REPLACE (
    coalesce(age_group, 'Unknown') AS age_group,
    coalesce(gender, 'Unknown') AS gender,
    coalesce(region, 'Unknown') AS region,
    coalesce(educational_board, 'Unknown') AS educational_board,
    coalesce(primary_subject, 'Unknown') AS primary_subject,
    coalesce(feature_usage, 'Unknown') AS feature_usage
)
FROM user_profiles
