SELECT min(row_id) AS row_id, * EXCLUDE (row_id, batch_no, sent_at), count(*) AS copies
FROM raw_invoices
GROUP BY ALL
