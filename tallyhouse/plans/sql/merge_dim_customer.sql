SELECT customer_id, customer_name, false AS is_new FROM dim_customer
UNION ALL
SELECT customer_id, arg_min(customer_name, place), true
FROM {{sales_in_load_order}} ANTI JOIN dim_customer USING (customer_id)
GROUP BY customer_id
