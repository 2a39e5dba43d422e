SELECT * EXCLUDE (row_id)
         REPLACE (nullif(invoice_id, '') AS invoice_id,
                  nullif(customer_name, '') AS customer_name,
                  nullif(remarks, '') AS remarks)
FROM {{clean_sales}}
