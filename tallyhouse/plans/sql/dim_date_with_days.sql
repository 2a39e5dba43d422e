-- The date dimension after adding `days(day)`, which the surrounding query defines.
SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_id, day AS full_date,
       day(day) AS day_no, month(day) AS month_no, year(day) AS year_no, quarter(day) AS quarter_no,
       CAST(strftime(day, '%U') AS INT) AS week_of_year, dayofweek(day) + 1 AS day_of_week,
       isodow(day) >= 6 AS is_weekend, true AS is_new
FROM days
WHERE date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL BY NAME
SELECT *, false AS is_new FROM dim_date
