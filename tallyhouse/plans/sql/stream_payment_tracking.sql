WITH events AS (
    SELECT invoice_id, status, sent_at,
           min(sent_at) FILTER (status = 'pending') OVER (PARTITION BY invoice_id) AS pending_at
    FROM {{cleaned_rows}} WHERE invoice_id IS NOT NULL
), invoices AS (
    SELECT invoice_id, pending_at,
           min(sent_at) FILTER (status = 'paid' AND sent_at >= pending_at) AS paid_at
    FROM events WHERE pending_at IS NOT NULL GROUP BY invoice_id, pending_at
)
SELECT *,
       CASE WHEN paid_at <= pending_at + INTERVAL 30 DAY THEN 'paid_in_time'
            WHEN paid_at IS NOT NULL THEN 'paid_late'
            WHEN (SELECT max(sent_at) FROM raw_invoices) > pending_at + INTERVAL 30 DAY THEN 'overdue'
            ELSE 'open' END AS outcome
FROM invoices
