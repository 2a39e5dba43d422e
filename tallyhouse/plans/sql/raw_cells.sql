-- One row per raw row and text column.
SELECT *
FROM raw_invoices
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    invoice_id, issue_date, customer_id, customer_name, item_description,
    qty, unit_price, total, status, remarks))
