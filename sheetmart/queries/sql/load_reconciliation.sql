WITH lines AS (
    SELECT *, (SELECT count(*) FROM user_profiles p WHERE p.user_id = r.user_id) AS profiles
    FROM marked r
),
days AS (
    SELECT loaded_at::DATE AS load_day, count(*) AS source_rows, sum(filled_price) AS source_pkr,
        count(*) FILTER (NOT is_kept) AS dropped_rows,
        coalesce(sum(filled_price) FILTER (NOT is_kept), 0) AS dropped_pkr,
        count(*) FILTER (is_kept AND profiles = 0) AS unmatched_rows,
        coalesce(sum(profiles - 1) FILTER (is_kept AND profiles > 1), 0)::BIGINT AS added_rows,
        coalesce(sum((profiles - 1) * filled_price) FILTER (is_kept AND profiles > 1), 0) added_pkr
    FROM lines
    GROUP BY load_day
)
SELECT *, source_rows - dropped_rows + added_rows AS fact_rows,
    source_pkr - dropped_pkr + added_pkr AS fact_pkr
FROM days
