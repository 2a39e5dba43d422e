SELECT *, if(invoice_id IS NULL, 0, count(*) OVER copies - 1) AS copies_removed
FROM fact_sales
WINDOW copies AS (PARTITION BY invoice_id, customer_id, product_id, date_id, qty, total, status)
QUALIFY invoice_id IS NULL OR sale_id = min(sale_id) OVER copies
