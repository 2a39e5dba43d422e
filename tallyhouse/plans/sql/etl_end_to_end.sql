WITH raw_invoices AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name, data_no) AS row_id,
           1 AS batch_no, NULL AS sent_at, * EXCLUDE (file_name, data_no)
    FROM {{csv_ingest}}
)
SELECT * FROM {{load_star}}
