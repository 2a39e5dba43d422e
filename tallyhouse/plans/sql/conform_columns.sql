WITH files AS (
    SELECT file_name,
           coalesce(any_value(header), []) AS names,
           count(*) FILTER (data_no > 0 AND len(fields) <= len(header)) AS accepted_records,
           count(*) FILTER (len(fields) > len(header)) AS rejected_records,
           ['invoice_id', 'issue_date', 'customer_id', 'customer_name',
            'qty', 'unit_price', 'total', 'status'] AS expected
    FROM (SELECT DISTINCT file_name FROM invoice_csv) LEFT JOIN {{csv_records}} USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
       len(names) AS column_count,
       coalesce(array_to_string(list_filter(expected, lambda n: NOT list_contains(names, n)), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_filter(names, lambda n: NOT list_contains(expected, n)), ','), '')
           AS extra_columns,
       accepted_records, rejected_records
FROM files
