WITH stored AS (
    SELECT invoice_id, total, status, state, count(*) OVER (PARTITION BY invoice_id) AS facts
    FROM fact_sales
    LEFT JOIN {{status_words}}
    ON word = lower(regexp_replace(status, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'))
    QUALIFY sale_id = max(sale_id) OVER (PARTITION BY invoice_id)
)
SELECT invoice_id, coalesce(facts, 0) AS stored_facts, e.total AS export_total, s.total AS stored_total,
       e.status AS export_status, s.status AS stored_status,
       CASE WHEN facts IS NULL THEN 'new'
            WHEN e.total IS DISTINCT FROM s.total THEN 'amount_differs'
            WHEN e.status <> coalesce(state, 'pending') THEN 'status_differs'
            ELSE 'same' END AS verdict
FROM {{clean_sales}} e LEFT JOIN stored s USING (invoice_id)
WHERE invoice_id IS NOT NULL
