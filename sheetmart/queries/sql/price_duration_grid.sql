WITH points AS (
    FROM facts UNPIVOT (value FOR axis IN (price_pkr, session_duration_min))
),
ranges AS (
    SELECT axis, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM points
    GROUP BY axis
),
bins AS (
    SELECT axis, bin::INT AS bin, bin * ((high - low) / 20) + low AS lower_edge,
        CASE WHEN bin = 19 THEN high ELSE (bin + 1) * ((high - low) / 20) + low END AS upper_edge
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges)
),
binned AS (
    FROM points JOIN bins USING (axis)
    WHERE value >= lower_edge AND (value < upper_edge OR bin = 19)
)
SELECT x.bin AS price_bin, y.bin AS duration_bin, x.lower_edge AS price_from,
    x.upper_edge AS price_to, y.lower_edge AS duration_from, y.upper_edge AS duration_to,
    count(*) AS row_count
FROM binned x JOIN binned y USING (revenue_row_id, profile_row_id)
WHERE x.axis = 'price_pkr' AND y.axis = 'session_duration_min'
GROUP BY ALL
