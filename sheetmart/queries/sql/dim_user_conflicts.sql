SELECT user_id, column_name, count(DISTINCT value) AS distinct_values,
    first(value ORDER BY profile_row_id) AS kept_value,
    last(value ORDER BY profile_row_id) AS latest_value,
    first(value ORDER BY profile_row_id) FILTER (value <> 'Unknown') AS first_known_value
FROM master
UNPIVOT (value FOR column_name IN (age_group, gender, region, educational_board, primary_subject))
GROUP BY user_id, column_name
HAVING distinct_values > 1
