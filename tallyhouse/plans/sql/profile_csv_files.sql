WITH cells AS (
    SELECT {'file_name': file_name, 'column_no': place, 'column_name': header[place]} AS key,
           data_no > 0 AS counts,
           if(counts, cells[place], NULL) AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM {{csv_records}})
    WHERE len(fields) <= len(header)
)
SELECT key.*, row_count, null_count, distinct_count, inferred_type
FROM {{cell_profile}}
