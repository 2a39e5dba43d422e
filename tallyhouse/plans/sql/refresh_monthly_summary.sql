SELECT month_start, count(*) AS sales, sum(coalesce(qty, 0)) AS units, sum(amount) AS revenue,
       count(*) FILTER (created_at >= TIMESTAMP '2025-10-01') AS new_sales
FROM {{dated_sales}}
GROUP BY month_start
