WITH names AS (
    SELECT customer_id, batch_no, arg_max(customer_name, row_id) AS customer_name
    FROM {{cleaned_rows}}
    WHERE NOT id_derived AND customer_name NOT IN ('unknown', '')
    GROUP BY customer_id, batch_no
), changes AS (
    SELECT * FROM names
    QUALIFY customer_name IS DISTINCT FROM lag(customer_name) OVER (PARTITION BY customer_id ORDER BY batch_no)
)
SELECT customer_id, row_number() OVER w AS version_no, customer_name, batch_no AS from_batch,
       lead(batch_no) OVER w AS to_batch, to_batch IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY customer_id ORDER BY batch_no)
