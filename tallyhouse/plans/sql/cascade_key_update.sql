WITH customers AS (
    SELECT * FROM {{customer_rekeys}}
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
        AND customer_id IN (SELECT customer_id FROM dim_customer)
        AND new_id NOT IN (SELECT customer_id FROM dim_customer)
), products AS (
    SELECT *
    FROM (SELECT product_id, arg_max(new_product_id, edit_id) AS new_id FROM product_edits
          WHERE edit_kind = 'rekey' AND product_id IS NOT NULL AND new_product_id IS NOT NULL
          GROUP BY product_id)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
        AND product_id IN (SELECT product_id FROM dim_product)
        AND new_id NOT IN (SELECT product_id FROM dim_product)
)
SELECT sale_id, coalesce(c.new_id, f.customer_id) AS customer_id,
       coalesce(p.new_id, f.product_id) AS product_id, total,
       c.new_id IS NOT NULL OR p.new_id IS NOT NULL AS was_changed
FROM fact_sales f LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)
