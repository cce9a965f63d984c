WITH ranges AS (
    SELECT product_category,
        CASE WHEN min(price_pkr) = max(price_pkr) THEN 0.5 ELSE 0 END AS margin,
        min(price_pkr) - margin AS low, max(price_pkr) + margin AS high
    FROM master
    GROUP BY product_category
),
bins AS (
    SELECT product_category, bin::INT AS bin, bin * ((high - low) / 20) + low AS lower_edge,
        CASE WHEN bin = 19 THEN high ELSE (bin + 1) * ((high - low) / 20) + low END AS upper_edge
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges)
)
SELECT bins.*, count(price_pkr) AS row_count
FROM bins LEFT JOIN master
    ON bins.product_category = master.product_category
    AND price_pkr >= lower_edge AND (price_pkr < upper_edge OR bin = 19)
GROUP BY ALL
