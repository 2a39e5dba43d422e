WITH requests AS (
    SELECT 'customer' AS dimension, customer_id AS key_value,
           (SELECT count(*) FROM fact_sales f WHERE f.customer_id = e.customer_id) AS fact_count,
           customer_id IN (SELECT customer_id FROM dim_customer) AS is_stored
    FROM customer_edits e WHERE edit_kind = 'delete' AND customer_id IS NOT NULL
    UNION
    SELECT 'product', CAST(product_id AS TEXT),
           (SELECT count(*) FROM fact_sales f WHERE f.product_id = e.product_id),
           product_id IN (SELECT product_id FROM dim_product)
    FROM product_edits e WHERE edit_kind = 'delete' AND product_id IS NOT NULL
)
SELECT dimension, key_value, fact_count,
       CASE WHEN NOT is_stored THEN 'not_found' WHEN fact_count > 0 THEN 'refused' ELSE 'deleted' END
           AS outcome
FROM requests
