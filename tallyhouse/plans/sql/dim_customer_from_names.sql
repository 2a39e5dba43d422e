SELECT 'C-' || sha1(lower(regexp_replace(if(customer_name = '', 'unknown', customer_name),
                                         '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')))[1:16]
           AS customer_id,
       arg_min(customer_name, row_id) AS customer_name,
       count(DISTINCT customer_name) AS spellings
FROM raw_invoices
WHERE customer_name IS NOT NULL
GROUP BY 1
