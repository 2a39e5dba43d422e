SELECT year_no AS year, month_no AS month, min(date_id) AS date_id, count(*) AS cantidad_transacciones,
       sum(qty) AS cantidad_vendida, sum(total) AS total_vendido,
       round(CAST(sum(total) * 10000000 AS HUGEINT) // nullif(count(total), 0) * 0.0000001, 6)
           AS ticket_promedio
FROM fact_sales JOIN dim_date USING (date_id)
GROUP BY year_no, month_no
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST
