WITH merges AS (
    SELECT product_id AS old_id, item_description,
           if(item_description IS NULL, product_id, min(product_id) OVER (PARTITION BY item_description))
               AS survivor
    FROM dim_product
)
SELECT survivor AS product_id, item_description, count(DISTINCT old_id) - 1 AS merged_ids,
       count(sale_id) FILTER (old_id <> survivor) AS moved_facts, count(sale_id) AS fact_count,
       coalesce(sum(total), 0) AS revenue
FROM merges LEFT JOIN fact_sales f ON f.product_id = old_id
GROUP BY survivor, item_description
