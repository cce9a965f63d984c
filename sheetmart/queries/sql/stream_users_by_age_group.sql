SELECT coalesce(age_group, 'Unknown') AS age_group, count(*) AS user_count
FROM (
    FROM purchases LEFT JOIN edited_profiles USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_id) = 1
)
GROUP BY ALL
