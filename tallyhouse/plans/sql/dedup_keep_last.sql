SELECT * EXCLUDE (batch_no, sent_at), if(invoice_id IS NULL, 1, count(*) OVER invoice) AS versions
FROM raw_invoices
WINDOW invoice AS (PARTITION BY invoice_id)
QUALIFY invoice_id IS NULL OR row_id = max(row_id) OVER invoice
