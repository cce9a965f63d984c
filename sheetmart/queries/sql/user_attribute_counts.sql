SELECT column_name, attribute_value, count(*) AS user_count,
    count(*) / (SELECT count(*) FROM users) AS share
FROM users UNPIVOT (
    attribute_value
    FOR column_name IN (age_group, gender, region, educational_board, primary_subject)
)
GROUP BY column_name, attribute_value
