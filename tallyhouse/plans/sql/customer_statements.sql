SELECT sale_id, customer_id, row_number() OVER w AS line_no, full_date, total,
       sum(coalesce(total, 0)) OVER w AS billed_to_date,
       sum(if(lower(status) NOT IN ('paid', 'pagado', 'completado', 'completed'), coalesce(total, 0), 0))
           OVER w AS unpaid_to_date
FROM fact_sales LEFT JOIN dim_date USING (date_id)
WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY full_date NULLS LAST, sale_id)
