WITH sales AS {{dated_sales}}, months AS (
    SELECT month_start, coalesce(sum(amount), 0) AS revenue
    FROM (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
                     AS month_start
          FROM sales)
    LEFT JOIN sales USING (month_start)
    GROUP BY month_start
)
SELECT month_start, revenue,
       revenue - lag(revenue) OVER (ORDER BY month_start) AS month_change,
       revenue - lag(revenue, 12) OVER (ORDER BY month_start) AS year_change,
       avg(revenue) OVER (ORDER BY month_start ROWS 2 PRECEDING) AS moving_average,
       sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start) AS year_to_date
FROM months
