WITH bare AS (
    SELECT row_id, qty,
           replace(replace(replace(replace(replace(
               COLUMNS('^(unit_price|total)$'), '$', ''), 'USD', ''), 'usd', ''), ',', ''), ' ', '')
    FROM raw_invoices
), numbers AS (
    SELECT row_id,
           regexp_extract(
               COLUMNS(* EXCLUDE (row_id)),
               '^[\s\pZ\x0B\x85]*([-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?)[\s\pZ\x0B\x85]*$',
               1)
    FROM bare
), typed AS (
    SELECT row_id,
           coalesce(TRY_CAST(trunc(TRY_CAST(qty AS DECIMAL(38, 20))) AS INT), 0) AS qty,
           TRY_CAST(unit_price AS DECIMAL(18, 6)) AS unit_price,
           TRY_CAST(total AS DECIMAL(18, 6)) AS stated_total,
           coalesce(stated_total, 0) = 0 AS was_imputed
    FROM numbers
)
SELECT row_id, qty, unit_price, stated_total,
       TRY_CAST(round(if(was_imputed, qty * CAST(coalesce(unit_price, 0) AS DECIMAL(38, 6)),
                         stated_total), 2) AS DECIMAL(12, 2)) AS total,
       was_imputed
FROM typed
