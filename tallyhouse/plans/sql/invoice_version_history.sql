SELECT row_id, invoice_id, row_number() OVER w AS version_no, lead(row_id) OVER w IS NULL AS is_last,
       if(row_number() OVER w = 1, NULL, concat_ws(',',
           if(issue_date IS DISTINCT FROM lag(issue_date) OVER w, 'issue_date', NULL),
           if(customer_id IS DISTINCT FROM lag(customer_id) OVER w, 'customer_id', NULL),
           if(customer_name IS DISTINCT FROM lag(customer_name) OVER w, 'customer_name', NULL),
           if(item_description IS DISTINCT FROM lag(item_description) OVER w, 'item_description', NULL),
           if(qty IS DISTINCT FROM lag(qty) OVER w, 'qty', NULL),
           if(unit_price IS DISTINCT FROM lag(unit_price) OVER w, 'unit_price', NULL),
           if(total IS DISTINCT FROM lag(total) OVER w, 'total', NULL),
           if(status IS DISTINCT FROM lag(status) OVER w, 'status', NULL))) AS changed_fields,
       total, status
FROM {{cleaned_rows}}
WHERE invoice_id IS NOT NULL
WINDOW w AS (PARTITION BY invoice_id ORDER BY row_id)
QUALIFY count(*) OVER (PARTITION BY invoice_id) > 1
