SELECT row_id, invoice_id, total, if(reasons = '', 'loaded', 'quarantined') AS outcome, reasons
FROM {{stream_clean_and_route}} SEMI JOIN {{kept_rows}} USING (row_id)
