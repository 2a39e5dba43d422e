-- The cleaned rows that deduplication keeps.
SELECT *
FROM {{cleaned_rows}}
QUALIFY row_id = if(
    invoice_id IS NOT NULL,
    max(row_id) OVER (PARTITION BY invoice_id),
    min(row_id) OVER (PARTITION BY invoice_id, issue_date, customer_id, customer_name,
                                   item_description, qty, unit_price, total, status, remarks))
