SELECT row_id,
       (SELECT min(product_id) FROM dim_product p WHERE p.item_description = r.item_description)
           AS product_id,
       (SELECT min(product_id) FROM dim_product p
        WHERE rtrim(strip_accents(lower(p.item_description)), ' ') = r.folded) AS lenient_product_id
FROM (SELECT *, strip_accents(lower(item_description)) AS folded FROM {{normalize_status_and_text}}) r
