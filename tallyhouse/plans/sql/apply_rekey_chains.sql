WITH judged AS (
    SELECT customer_id AS previous_customer_id, customer_name, final_customer_id,
           CASE WHEN loops IS NULL THEN 'untouched'
                WHEN loops THEN 'loop'
                WHEN final_customer_id IN (SELECT customer_id FROM dim_customer) THEN 'taken'
                WHEN count(*) OVER (PARTITION BY final_customer_id) > 1 THEN 'contested'
                ELSE 'moved' END AS outcome
    FROM dim_customer LEFT JOIN {{resolve_rekey_chains}} USING (customer_id)
), customers AS (
    SELECT if(outcome = 'moved', final_customer_id, previous_customer_id) AS customer_id,
           previous_customer_id, customer_name, outcome
    FROM judged
), facts AS (
    SELECT coalesce(customers.customer_id, fact_sales.customer_id) AS customer_id, sale_id, total
    FROM fact_sales LEFT JOIN customers ON previous_customer_id = fact_sales.customer_id
)
SELECT customers.*, count(sale_id) AS fact_count, coalesce(sum(total), 0) AS revenue
FROM customers LEFT JOIN facts USING (customer_id)
GROUP BY ALL
