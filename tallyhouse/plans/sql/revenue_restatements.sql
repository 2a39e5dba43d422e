-- Deduplicates the export afresh for every delivery, and compares the states.
WITH cleaned AS MATERIALIZED (
    SELECT *, CAST(date_trunc('month', issue_date) AS DATE) AS month_start FROM {{cleaned_rows}}
), deliveries AS (
    SELECT DISTINCT batch_no AS upto FROM cleaned
), states AS (
    SELECT upto, month_start, total, status,
           row_id = if(
               invoice_id IS NOT NULL,
               max(row_id) OVER (PARTITION BY upto, invoice_id),
               min(row_id) OVER (PARTITION BY upto, invoice_id, issue_date, customer_id, customer_name,
                                              item_description, qty, unit_price, total, status, remarks)
           ) AS is_kept
    FROM cleaned JOIN deliveries ON batch_no <= upto
), figures AS (
    SELECT upto AS batch_no, month_start, coalesce(sum(total) FILTER (is_kept), 0) AS revenue,
           coalesce(sum(total) FILTER (is_kept AND status <> 'paid'), 0) AS pending
    FROM states WHERE month_start IS NOT NULL GROUP BY upto, month_start
)
SELECT batch_no, month_start, revenue, revenue - lag(revenue, 1, 0) OVER w AS revenue_change,
       pending, pending - lag(pending, 1, 0) OVER w AS pending_change
FROM figures
WINDOW w AS (PARTITION BY month_start ORDER BY batch_no)
QUALIFY revenue_change <> 0 OR pending_change <> 0
