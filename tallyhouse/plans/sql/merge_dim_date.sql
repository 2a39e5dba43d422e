WITH days AS (SELECT DISTINCT issue_date AS day FROM {{clean_sales}} WHERE issue_date IS NOT NULL)
SELECT * FROM {{dim_date_with_days}}
