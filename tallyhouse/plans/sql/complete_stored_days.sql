SELECT date_id, day AS full_date, day(day) AS day_no, coalesce(month_no, month(day)) AS month_no,
       coalesce(year_no, year(day)) AS year_no, quarter(day) AS quarter_no,
       CAST(strftime(day, '%U') AS INT) AS week_of_year, dayofweek(day) + 1 AS day_of_week,
       isodow(day) >= 6 AS is_weekend
FROM (
    SELECT *, CAST(date_id AS TEXT) AS digits,
           coalesce(full_date, CAST(try_strptime(if(length(digits) = 8, digits, NULL), '%Y%m%d') AS DATE))
               AS day
    FROM dim_date
)
