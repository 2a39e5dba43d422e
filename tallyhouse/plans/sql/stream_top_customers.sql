SELECT row_number() OVER (ORDER BY sum(total) DESC NULLS LAST, customer_id) AS position,
       customer_id, customer_name, sum(total) AS total
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY customer_id, customer_name
ORDER BY position
LIMIT 5
