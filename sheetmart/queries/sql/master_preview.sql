SELECT row_number() OVER (ORDER BY revenue_row_id, profile_row_id)::INT AS line_no, *
FROM master
QUALIFY line_no <= 5
