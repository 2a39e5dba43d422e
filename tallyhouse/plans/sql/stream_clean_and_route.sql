WITH checked AS (
    SELECT *,
           concat_ws(',', if(issue_date IS NULL, 'no_date', NULL),
                     if(item_description IS NULL, 'no_product', NULL),
                     if(total IS NULL, 'total_out_of_range', NULL),
                     if(length(customer_id) > 50, 'customer_id_too_long', NULL),
                     if(length(customer_name) > 200, 'customer_name_too_long', NULL)) AS reasons
    FROM {{cleaned_rows}}
)
SELECT row_id, invoice_id, issue_date, customer_id, customer_name, item_description, qty, unit_price,
       total, status, remarks, if(reasons = '', 'clean', 'quarantine') AS route, reasons
FROM checked
