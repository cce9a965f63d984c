SELECT feature_usage, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, feature_usage) AS place
FROM user_profiles
WHERE feature_usage IS NOT NULL
GROUP BY feature_usage
