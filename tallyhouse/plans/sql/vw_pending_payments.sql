SELECT count(DISTINCT customer_id) AS cantidad_deudores, count(*) AS cantidad_facturas_pendientes,
       sum(total) AS monto_pendiente_total,
       round(CAST(sum(total) * 10000000 AS HUGEINT) // nullif(count(total), 0) * 0.0000001, 6)
           AS factura_promedio_pendiente
FROM fact_sales
WHERE lower(status) IN ('pending', 'pendiente')
