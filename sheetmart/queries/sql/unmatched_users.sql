WITH counts AS (
    SELECT user_id, count(*) FILTER (is_kept IS NULL) AS profile_rows,
        count(*) FILTER (is_kept) AS kept_rows, count(*) FILTER (NOT is_kept) AS dropped_rows,
        coalesce(sum(filled_price) FILTER (is_kept), 0) AS kept_pkr
    FROM (FROM marked UNION ALL BY NAME SELECT user_id FROM user_profiles)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id,
    CASE WHEN kept_rows > 0 AND profile_rows = 0 THEN 'no_profile'
        WHEN profile_rows > 0 AND kept_rows + dropped_rows = 0 THEN 'no_purchase'
        WHEN profile_rows > 0 AND kept_rows = 0 THEN 'only_dropped' END AS state,
    * EXCLUDE (user_id)
FROM counts
WHERE state IS NOT NULL
