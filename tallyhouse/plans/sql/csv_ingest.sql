SELECT file_name, data_no,
       cells[list_position(header, 'invoice_id')] AS invoice_id,
       cells[list_position(header, 'issue_date')] AS issue_date,
       cells[list_position(header, 'customer_id')] AS customer_id,
       cells[list_position(header, 'customer_name')] AS customer_name,
       cells[list_position(header, 'item_description')] AS item_description,
       cells[list_position(header, 'qty')] AS qty,
       cells[list_position(header, 'unit_price')] AS unit_price,
       cells[list_position(header, 'total')] AS total,
       cells[list_position(header, 'status')] AS status,
       cells[list_position(header, 'remarks')] AS remarks
FROM {{csv_records}}
WHERE data_no > 0 AND len(fields) <= len(header)
