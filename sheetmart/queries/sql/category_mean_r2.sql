SELECT CASE WHEN count(*) < 2 THEN 'NaN'::DOUBLE WHEN min(price_pkr) = max(price_pkr) THEN 1
    ELSE 1 - avg(error * error) / var_pop(price_pkr) END AS r2
FROM (
    SELECT *, price_pkr - avg(price_pkr) OVER (PARTITION BY product_category) AS error FROM master
)
