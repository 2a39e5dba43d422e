SELECT sale_id, 'customer_id' AS key_column, customer_id AS key_value
FROM fact_sales ANTI JOIN dim_customer USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT sale_id, 'product_id', CAST(product_id AS TEXT)
FROM fact_sales ANTI JOIN dim_product USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT sale_id, 'date_id', CAST(date_id AS TEXT)
FROM fact_sales ANTI JOIN dim_date USING (date_id) WHERE date_id IS NOT NULL
