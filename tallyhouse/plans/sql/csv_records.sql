-- The non-blank records of the archived files as fields; the header has data_no 0.
WITH trimmed AS (
    SELECT file_name, record_no,
           regexp_replace(
               if(record_no = min(record_no) OVER (PARTITION BY file_name),
                  regexp_replace(record_text, '^\x{FEFF}', ''), record_text),
               '\r$', '') AS text
    FROM invoice_csv
), split AS (
    SELECT file_name, text,
           row_number() OVER (PARTITION BY file_name ORDER BY record_no) - 1 AS data_no,
           list_transform(
               regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM trimmed
    WHERE NOT regexp_full_match(text, '[ \t]*')
)
SELECT *,
       first(fields) OVER (PARTITION BY file_name ORDER BY data_no) AS header,
       list_transform(fields, lambda f: if(
           f IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
           NULL, f)) AS cells
FROM split
