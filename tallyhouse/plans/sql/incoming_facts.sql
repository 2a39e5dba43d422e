-- The clean sales with their keys in the stored star, once its dimensions are extended.
SELECT place, invoice_id, customer_id, product_id, date_id, qty, total, status
FROM {{sales_in_load_order}}
LEFT JOIN (SELECT item_description, min(product_id) AS product_id FROM {{merge_dim_product}} GROUP BY ALL)
USING (item_description)
