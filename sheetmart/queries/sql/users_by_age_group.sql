SELECT age_group, count(*) AS user_count,
    row_number() OVER (ORDER BY count(*) DESC, age_group)::INT AS bar_no
FROM users
GROUP BY age_group
