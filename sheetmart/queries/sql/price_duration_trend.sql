SELECT product_category, count(*) AS row_count,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (SELECT product_category, session_duration_min AS x, price_pkr AS y FROM master)
GROUP BY ROLLUP (product_category)
HAVING row_count > 0
