SELECT customer_id, count(*) AS unpaid_invoices, coalesce(sum(total), 0) AS pending_total
FROM {{clean_sales}}
WHERE status <> 'paid'
GROUP BY customer_id
