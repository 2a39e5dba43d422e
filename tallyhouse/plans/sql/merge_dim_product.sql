SELECT product_id, item_description, false AS is_new FROM dim_product
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM dim_product) + row_number() OVER (ORDER BY min(place)),
       item_description, true
FROM (SELECT coalesce(item_description, 'unknown') AS item_description, place
      FROM {{sales_in_load_order}})
ANTI JOIN dim_product USING (item_description)
GROUP BY item_description
