-- The facts whose day is known, with their month and their total with null as 0.
SELECT f.*, full_date, CAST(date_trunc('month', full_date) AS DATE) AS month_start,
       coalesce(total, 0) AS amount
FROM fact_sales f JOIN dim_date USING (date_id)
WHERE full_date IS NOT NULL
