-- The clean sales with their date key and their place in a load.
SELECT *,
       CAST(strftime(issue_date, '%Y%m%d') AS BIGINT) AS date_id,
       row_number() OVER (ORDER BY invoice_id NULLS LAST, row_id) AS place
FROM {{clean_sales}}
