SELECT user_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM purchases
GROUP BY user_id
QUALIFY row_estimate * 200 >= total_rows
