SELECT user_id, count(DISTINCT profile_row_id) AS profile_rows,
    count(DISTINCT revenue_row_id) AS kept_rows, count(*) - kept_rows AS added_rows,
    sum(price_pkr) * (profile_rows - 1) / profile_rows AS added_pkr
FROM master
GROUP BY user_id
HAVING profile_rows > 1
