WITH files AS (
    SELECT file_name, any_value(header) AS header, count(*) AS records,
           list(text ORDER BY data_no) AS texts
    FROM {{csv_records}}
    WHERE data_no > 0
    GROUP BY file_name
)
SELECT file_name, min(file_name) OVER (PARTITION BY header, texts) AS copy_of, records
FROM files
QUALIFY file_name <> copy_of
