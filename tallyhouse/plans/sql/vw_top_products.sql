SELECT product_id, item_description, count(*) AS cantidad_ventas, sum(qty) AS cantidad_vendida,
       sum(total) AS ingresos_totales
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY product_id, item_description
ORDER BY ingresos_totales DESC NULLS LAST, product_id
