WITH facts AS MATERIALIZED {{load_star_incremental}}, days AS (
    SELECT date_id, year_no, month_no FROM {{populate_calendar}}
    UNION
    SELECT date_id, year_no, month_no FROM {{merge_dim_date}}
)
SELECT 'vw_sales_by_month' AS view_name, CAST(min(date_id) AS VARCHAR) AS row_key,
       NULL AS label, count(*) AS sales, sum(qty) AS units, sum(total) AS amount
FROM facts JOIN days USING (date_id)
GROUP BY year_no, month_no
UNION ALL
SELECT 'vw_top_customers', customer_id, customer_name, count(*), sum(qty), sum(total)
FROM facts SEMI JOIN {{merge_dim_customer}} USING (customer_id)
GROUP BY customer_id, customer_name
UNION ALL
SELECT 'vw_top_products', CAST(product_id AS VARCHAR), item_description,
       count(*), sum(qty), sum(total)
FROM facts SEMI JOIN {{merge_dim_product}} USING (product_id)
GROUP BY product_id, item_description
UNION ALL
SELECT 'vw_pending_payments', 'all', NULL, count(*), NULL, sum(total)
FROM facts
WHERE lower(status) IN ('pending', 'pendiente')
