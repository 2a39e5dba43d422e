WITH kept AS (
    SELECT *
    FROM {{cleaned_rows}}
    QUALIFY row_id = if(
        invoice_id IS NOT NULL,
        max(row_id) OVER (PARTITION BY batch_no, invoice_id),
        min(row_id) OVER (PARTITION BY batch_no, invoice_id, issue_date, customer_id, customer_name,
                                       item_description, qty, unit_price, total, status, remarks))
), sales AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY batch_no, invoice_id NULLS LAST, row_id) AS sale_id
    FROM kept
), products AS (
    SELECT coalesce(item_description, 'unknown') AS description,
           row_number() OVER (ORDER BY min(sale_id)) AS product_id
    FROM sales
    GROUP BY description
)
SELECT sale_id, invoice_id, customer_id,
       first(customer_name) OVER (PARTITION BY customer_id ORDER BY sale_id) AS customer_name,
       product_id, item_description, CAST(strftime(issue_date, '%Y%m%d') AS BIGINT) AS date_id,
       issue_date AS full_date, qty, total, status, batch_no
FROM sales LEFT JOIN products ON description = item_description
