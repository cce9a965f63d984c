WITH spellings AS (
    SELECT column_name, spelling,
        trim(regexp_replace(lower(nfc_normalize(spelling)), '[\t-\r\x85\pZ]+', ' ', 'g')) AS folded,
        count(*) AS row_count
    FROM (FROM revenue_rows UNION ALL BY NAME FROM user_profiles)
    UNPIVOT (spelling FOR column_name IN (product_category, revenue_model, payment_status,
        age_group, gender, region, educational_board, primary_subject, feature_usage))
    GROUP BY column_name, spelling
)
SELECT *, first(spelling) OVER (variants ORDER BY row_count DESC, spelling) AS usual_spelling
FROM spellings
WINDOW variants AS (PARTITION BY column_name, folded)
QUALIFY count(*) OVER variants > 1
