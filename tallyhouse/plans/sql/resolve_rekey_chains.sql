-- Walks backwards from the ends of the chains; whatever is never reached leads into a loop.
WITH RECURSIVE links AS {{customer_rekeys}}, ended AS (
    SELECT customer_id, new_id AS final_customer_id, 1 AS hops
    FROM links WHERE new_id NOT IN (SELECT customer_id FROM links)
    UNION ALL
    SELECT links.customer_id, final_customer_id, hops + 1
    FROM links JOIN ended ON new_id = ended.customer_id
)
SELECT customer_id, final_customer_id, hops, hops IS NULL AS loops
FROM links LEFT JOIN ended USING (customer_id)
