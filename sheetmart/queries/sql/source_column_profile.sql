WITH cells AS (
    SELECT 'revenue_rows' AS source_table, *
    FROM (SELECT COLUMNS(* EXCLUDE (row_id, remarks, loaded_at))::VARCHAR FROM revenue_rows)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'user_profiles', *
    FROM (SELECT COLUMNS(* EXCLUDE (row_id, remarks, loaded_at))::VARCHAR FROM user_profiles)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
),
counts AS (
    SELECT source_table, column_name, count(*) AS occurrences,
        CASE WHEN column_name NOT IN ('transaction_id', 'price_pkr', 'session_duration_min')
            THEN text WHEN text = '-0.0' THEN '0.0' ELSE nullif(text, 'nan') END AS value
    FROM cells
    GROUP BY ALL
),
listed AS (
    SELECT 'revenue_rows' AS source_table, column_name FROM (DESCRIBE revenue_rows)
    UNION ALL SELECT 'user_profiles', column_name FROM (DESCRIBE user_profiles)
)
SELECT source_table, column_name, coalesce(sum(occurrences), 0)::BIGINT AS row_count,
    coalesce(sum(occurrences) FILTER (value IS NULL), 0)::BIGINT AS missing_count,
    count(value) AS distinct_count,
    coalesce(max(occurrences) FILTER (value IS NOT NULL), 0) AS top_count,
    min(measure) AS min_value, max(measure) AS max_value
FROM (
    SELECT *, if(column_name IN ('price_pkr', 'session_duration_min'), value::DOUBLE, NULL) measure
    FROM listed LEFT JOIN counts USING (source_table, column_name)
    WHERE column_name NOT IN ('row_id', 'remarks', 'loaded_at')
)
GROUP BY source_table, column_name
