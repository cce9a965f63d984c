WITH RECURSIVE banded (level, duration_from, duration_to, x, n, total, squares, low, high) AS (
    SELECT 0, NULL::DOUBLE, NULL::DOUBLE, session_duration_min, count(*), sum(price_pkr),
        sum(price_pkr * price_pkr), min(price_pkr), max(price_pkr)
    FROM master
    GROUP BY session_duration_min
    UNION ALL
    SELECT level + 1, CASE WHEN x > cut THEN cut ELSE duration_from END,
        CASE WHEN x <= cut THEN cut ELSE duration_to END, x, n, total, squares, low, high
    FROM (
        SELECT *, min(midpoint) FILTER (prices_differ AND error - least <= 1e-12 * abs(least))
            OVER (PARTITION BY duration_from) AS cut
        FROM (
            SELECT *, min(error) OVER (PARTITION BY duration_from) AS least
            FROM (
                SELECT *, (x + lead(x) OVER below) / 2 AS midpoint,
                    min(low) OVER band < max(high) OVER band AS prices_differ,
                    sum(squares) OVER band - pow(sum(total) OVER below, 2) / sum(n) OVER below
                        - pow(sum(total) OVER above, 2) / sum(n) OVER above AS error
                FROM banded
                WHERE level < 4
                WINDOW band AS (PARTITION BY duration_from),
                    below AS (PARTITION BY duration_from ORDER BY x),
                    above AS (PARTITION BY duration_from ORDER BY x
                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
            )
        )
    )
)
SELECT row_number() OVER (ORDER BY min(x))::INT AS band_no, duration_from, duration_to,
    sum(n)::BIGINT AS row_count, sum(total) / sum(n) AS mean_price
FROM banded
WHERE level = 4
GROUP BY duration_from, duration_to
