SELECT customer_id, customer_name, count(*) AS cantidad_compras, sum(qty) AS cantidad_vendida,
       sum(total) AS total_facturado,
       round(CAST(sum(total) * 10000000 AS HUGEINT) // nullif(count(total), 0) * 0.0000001, 6)
           AS compra_promedio
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY customer_id, customer_name
ORDER BY total_facturado DESC NULLS LAST, customer_id
