WITH stripped AS (
    SELECT row_id,
           upper(regexp_replace(customer_id, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS id,
           lower(regexp_replace(customer_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS written,
           coalesce(nullif(written, 'nan'), 'unknown') AS name,
           coalesce(id IN ('', 'NAN'), true) AS id_derived
    FROM raw_invoices
)
SELECT row_id,
       if(id_derived, 'C-' || sha1(if(name = '', 'unknown', name))[1:16], id) AS customer_id,
       name AS customer_name,
       id_derived
FROM stripped
