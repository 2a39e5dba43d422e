-- Every raw row with its cleaned fields and audit columns.
SELECT *
FROM (SELECT row_id, batch_no, sent_at, invoice_id, remarks FROM raw_invoices)
JOIN {{parsed_dates}} USING (row_id)
JOIN {{normalize_customers}} USING (row_id)
JOIN {{normalize_amounts}} USING (row_id)
JOIN {{normalize_status_and_text}} USING (row_id)
