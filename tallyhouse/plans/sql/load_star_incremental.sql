WITH facts AS (
    SELECT * EXCLUDE (created_at), false AS is_new FROM fact_sales
    UNION ALL
    SELECT (SELECT coalesce(max(sale_id), 0) FROM fact_sales) + place, * EXCLUDE (place), true
    FROM {{incoming_facts}}
)
SELECT sale_id, invoice_id, customer_id, customer_name, product_id, item_description,
       date_id, full_date, qty, total, status, facts.is_new
FROM facts
LEFT JOIN {{merge_dim_customer}} USING (customer_id)
LEFT JOIN {{merge_dim_product}} USING (product_id)
LEFT JOIN {{merge_dim_date}} USING (date_id)
