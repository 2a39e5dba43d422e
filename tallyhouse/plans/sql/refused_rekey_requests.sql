WITH requests(dimension, old_key, new_key) AS (
    SELECT 'customer', customer_id, new_id FROM {{customer_rekeys}}
    UNION ALL
    SELECT 'product', CAST(product_id AS TEXT), CAST(arg_max(new_product_id, edit_id) AS TEXT)
    FROM product_edits
    WHERE edit_kind = 'rekey' AND product_id IS NOT NULL AND new_product_id IS NOT NULL
    GROUP BY product_id
), stored AS (
    SELECT ['customer', customer_id] FROM dim_customer
    UNION ALL
    SELECT ['product', CAST(product_id AS TEXT)] FROM dim_product
)
SELECT *,
       CASE WHEN [dimension, old_key] NOT IN (FROM stored) THEN 'unknown_key'
            WHEN [dimension, new_key] IN (FROM stored) THEN 'new_key_taken'
            WHEN count(*) OVER (PARTITION BY dimension, new_key) > 1 THEN 'new_key_wanted_twice'
       END AS refusal
FROM requests
QUALIFY refusal IS NOT NULL
