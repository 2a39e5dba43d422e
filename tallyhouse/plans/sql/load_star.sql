WITH sales AS MATERIALIZED {{sales_in_load_order}}, products AS (
    SELECT coalesce(item_description, 'unknown') AS description,
           row_number() OVER (ORDER BY min(place)) AS product_id
    FROM sales
    GROUP BY description
)
SELECT place AS sale_id, invoice_id, customer_id,
       first(customer_name) OVER (PARTITION BY customer_id ORDER BY place) AS customer_name,
       product_id, item_description, date_id, issue_date AS full_date, qty, total, status
FROM sales LEFT JOIN products ON description = item_description
