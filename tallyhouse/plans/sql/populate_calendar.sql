WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT * FROM {{dim_date_with_days}}
