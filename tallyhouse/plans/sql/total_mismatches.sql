SELECT row_id, invoice_id, qty, unit_price, total,
       round(qty * CAST(unit_price AS DECIMAL(38, 6)), 2) AS expected_total,
       total - expected_total AS difference
FROM {{kept_rows}}
WHERE NOT was_imputed AND qty <> 0 AND unit_price <> 0 AND abs(difference) > 0.01
