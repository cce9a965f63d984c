WITH edited_users AS (
    SELECT user_id,
        coalesce(COLUMNS('age_group|gender|region|educational_board|primary_subject'), 'Unknown'),
        count(*) OVER buyer AS fact_rows,
        sum(if(NOT isnan(session_duration_min), session_duration_min, 0)) OVER buyer
            AS duration_total_min
    FROM purchases LEFT JOIN edited_profiles USING (user_id)
    WINDOW buyer AS (PARTITION BY user_id)
    QUALIFY row_number() OVER (buyer ORDER BY row_id) = 1
)
SELECT a.* EXCLUDE (fact_rows, duration_total_min),
    (a.age_group, a.gender, a.region, a.educational_board, a.primary_subject)
        <> (b.age_group, b.gender, b.region, b.educational_board, b.primary_subject) AS changed,
    fact_rows, duration_total_min
FROM edited_users a JOIN users b USING (user_id)
