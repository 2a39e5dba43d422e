-- Pieces are replayed in arrival order, so the copy that passes is the first.
SELECT min(row_id) AS row_id, * EXCLUDE (row_id, batch_no) FROM raw_invoices GROUP BY ALL
