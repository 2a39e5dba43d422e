SELECT * FROM {{csv_ingest}}
