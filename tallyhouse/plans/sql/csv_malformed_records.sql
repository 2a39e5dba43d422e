SELECT file_name, data_no,
       if(len(fields) > len(header), 'too_many_fields', 'too_few_fields') AS problem,
       len(fields) AS field_count,
       len(header) AS header_count
FROM {{csv_records}}
WHERE len(fields) <> len(header)
