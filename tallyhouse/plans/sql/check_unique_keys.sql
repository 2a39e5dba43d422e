WITH copies(table_name, column_name, n) AS (
    SELECT 'dim_customer', 'customer_id', count(customer_id) FROM dim_customer GROUP BY customer_id
    UNION ALL SELECT 'dim_product', 'product_id', count(product_id) FROM dim_product GROUP BY product_id
    UNION ALL SELECT 'dim_product', 'item_description', count(item_description) FROM dim_product
              GROUP BY item_description
    UNION ALL SELECT 'dim_date', 'date_id', count(date_id) FROM dim_date GROUP BY date_id
    UNION ALL SELECT 'dim_date', 'full_date', count(full_date) FROM dim_date GROUP BY full_date
    UNION ALL SELECT 'fact_sales', 'sale_id', count(sale_id) FROM fact_sales GROUP BY sale_id
    UNION ALL SELECT 'fact_sales', 'invoice_id', count(invoice_id) FROM fact_sales GROUP BY invoice_id
)
SELECT table_name, column_name, sum(n) AS checked_rows, count(*) FILTER (n > 1) AS repeated_values,
       sum(n) - count(*) FILTER (n > 0) AS surplus_rows, max(n) AS most_copies, max(n) <= 1 AS passed
FROM copies
GROUP BY table_name, column_name
