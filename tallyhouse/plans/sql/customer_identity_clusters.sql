WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT customer_id, customer_name FROM {{normalize_customers}}
), reached AS (
    SELECT customer_id, customer_id AS origin FROM pairs
    UNION
    SELECT b.customer_id, origin
    FROM reached JOIN pairs a USING (customer_id) JOIN pairs b USING (customer_name)
    WHERE customer_name NOT IN ('unknown', '') AND origin < b.customer_id
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
