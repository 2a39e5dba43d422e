SELECT column_name,
       regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
       count(*) AS value_count,
       count(*) FILTER (CASE column_name WHEN 'issue_date' THEN issue_date IS NULL
                                         WHEN 'unit_price' THEN unit_price IS NULL
                                         ELSE stated_total IS NULL END) AS unreadable_count,
       min(value) AS example
FROM {{raw_cells}} JOIN {{cleaned_rows}} USING (row_id)
WHERE column_name IN ('issue_date', 'unit_price', 'total') AND value IS NOT NULL
GROUP BY ALL
