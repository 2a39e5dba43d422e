WITH parts AS (
    SELECT regexp_extract(
               upper(regexp_replace(invoice_id, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')),
               '(?s)^(.+)-([0-9]{1,18})$', ['series', 'digits']) AS id
    FROM (SELECT invoice_id FROM raw_invoices UNION SELECT invoice_id FROM fact_sales)
), numbers AS (
    SELECT DISTINCT id.series AS series, CAST(id.digits AS BIGINT) AS number FROM parts WHERE id.digits <> ''
)
SELECT series, lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing, number - first_missing AS missing_count
FROM numbers
QUALIFY missing_count > 0
