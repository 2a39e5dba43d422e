WITH months AS (
    SELECT product_id, year(full_date) * 12 + month(full_date) AS month, sum(amount) AS amount
    FROM {{dated_sales}} WHERE product_id IS NOT NULL GROUP BY ALL
), points AS (
    SELECT product_id, month - first_month AS x, coalesce(amount, 0) AS y
    FROM (SELECT product_id, min(month) AS first_month,
                 unnest(generate_series(min(month), (SELECT max(month) FROM months))) AS month
          FROM months GROUP BY product_id)
    LEFT JOIN months USING (product_id, month)
)
SELECT product_id, count(*) AS months, sum(y) AS revenue,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM points
GROUP BY product_id
HAVING count(*) >= 3
