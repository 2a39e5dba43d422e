SELECT row_id, invoice_id, issue_date, customer_id, customer_name, item_description,
       qty, unit_price, total, status, remarks
FROM {{kept_rows}}
