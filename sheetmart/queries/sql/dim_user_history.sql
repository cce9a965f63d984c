WITH arrivals AS (FROM user_profiles UNION ALL BY NAME FROM profile_updates),
ever AS (SELECT DISTINCT user_id AS buyer, row_id FROM arrivals SEMI JOIN users USING (user_id)),
moments AS (
    SELECT DISTINCT buyer, loaded_at AS valid_from FROM ever JOIN arrivals USING (row_id)
    UNION ALL SELECT user_id, NULL FROM users
),
lines_then AS (
    FROM moments JOIN ever USING (buyer) JOIN arrivals USING (row_id)
    WHERE loaded_at <= valid_from
    QUALIFY row_number() OVER (
        PARTITION BY buyer, valid_from, row_id ORDER BY update_id DESC NULLS LAST
    ) = 1
),
states AS (
    SELECT buyer, valid_from,
        coalesce(COLUMNS('^(age_group|gender|region|educational_board|primary_subject)$'), 'Unknown')
    FROM moments LEFT JOIN (FROM lines_then WHERE user_id = buyer) USING (buyer, valid_from)
    QUALIFY row_number() OVER (PARTITION BY buyer, valid_from ORDER BY row_id) = 1
),
changes AS (
    SELECT *, [age_group, gender, region, educational_board, primary_subject] AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY buyer ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT buyer AS user_id, (row_number() OVER in_time)::INT AS version, valid_from,
        lead(valid_from) OVER in_time AS valid_to, * EXCLUDE (buyer, valid_from, state)
    FROM changes
    WINDOW in_time AS (PARTITION BY buyer ORDER BY valid_from NULLS FIRST)
)
SELECT v.*, count(p.user_id) AS purchases, coalesce(sum(price_pkr), 0) AS revenue_pkr
FROM versions v LEFT JOIN purchases p
    ON v.user_id = p.user_id
    AND coalesce(valid_from <= date, true) AND coalesce(date < valid_to, true)
GROUP BY ALL
