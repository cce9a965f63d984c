WITH stated AS (
    SELECT session_duration_min AS minutes FROM user_profiles WHERE NOT isnan(session_duration_min)
),
ranges AS (
    SELECT CASE WHEN min(minutes) = max(minutes) THEN 0.5 ELSE 0 END AS margin,
        coalesce(min(minutes) - margin, 0) AS low, coalesce(max(minutes) + margin, 1) AS high
    FROM stated
),
bins AS (
    SELECT bin::INT AS bin, bin * ((high - low) / 20) + low AS lower_edge,
        CASE WHEN bin = 19 THEN high ELSE (bin + 1) * ((high - low) / 20) + low END AS upper_edge
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges)
)
SELECT bins.*, count(minutes) AS row_count
FROM bins LEFT JOIN stated
    ON minutes >= lower_edge AND (minutes < upper_edge OR bin = 19)
GROUP BY ALL
