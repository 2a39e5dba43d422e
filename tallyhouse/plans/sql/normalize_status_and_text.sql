WITH stripped AS (
    SELECT row_id,
           regexp_replace(COLUMNS('^(item_description|status)$'),
                          '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')
    FROM raw_invoices
)
SELECT row_id,
       nullif(nullif(item_description, ''), 'nan') AS item_description,
       coalesce(state, 'pending') AS status,
       state IS NULL AS status_defaulted
FROM stripped LEFT JOIN {{status_words}} ON word = lower(status)
