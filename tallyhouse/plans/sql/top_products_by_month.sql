WITH ranked AS (
    SELECT month_start,
           row_number() OVER (PARTITION BY month_start ORDER BY sum(amount) DESC, product_id) AS position,
           product_id, item_description, sum(amount) AS revenue, sum(coalesce(qty, 0)) AS units
    FROM {{dated_sales}} JOIN dim_product USING (product_id)
    GROUP BY month_start, product_id, item_description
)
SELECT now.*, earlier.position AS previous_position
FROM ranked now
LEFT JOIN ranked earlier
ON earlier.product_id = now.product_id AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.position <= 5
