WITH ranked AS (
    SELECT customer_id, row_number() OVER w AS position, sum(total) AS revenue,
           sum(sum(total)) OVER w AS cumulative_revenue, sum(sum(total)) OVER () AS overall
    FROM fact_sales JOIN dim_customer USING (customer_id)
    GROUP BY customer_id
    HAVING sum(total) > 0
    WINDOW w AS (ORDER BY sum(total) DESC, customer_id)
)
SELECT * EXCLUDE (overall), CAST(cumulative_revenue AS DOUBLE) / overall AS cumulative_share,
       CASE WHEN cumulative_revenue - revenue < overall * 0.80 THEN 'A'
            WHEN cumulative_revenue - revenue < overall * 0.95 THEN 'B' ELSE 'C' END AS tier
FROM ranked
