WITH predicted AS (
    SELECT product_category, price_pkr, price_pkr - coalesce(
        avg(price_pkr) OVER (PARTITION BY session_duration_min
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
        avg(price_pkr) OVER (
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    ) AS error
    FROM master
)
SELECT product_category, count(*) AS row_count, avg(error * error) AS mse,
    CASE WHEN count(*) = 1 THEN 'NaN'::DOUBLE
        WHEN min(price_pkr) = max(price_pkr) THEN (mse = 0)::DOUBLE
        ELSE 1 - mse / var_pop(price_pkr) END AS r2,
    min(price_pkr) AS actual_min, max(price_pkr) AS actual_max
FROM predicted
GROUP BY ROLLUP (product_category)
