SELECT sale_id, invoice_id, customer_id, customer_name, full_date, total, status
FROM {{sales_wide_export}}
WHERE lower(status) NOT IN ('paid', 'pagado', 'completado', 'completed')
