WITH debts AS (
    SELECT *, DATE '2025-12-31' - full_date AS age, coalesce(total, 0) AS amount
    FROM {{sales_wide_export}}
    WHERE lower(status) IN ('pending', 'pendiente') AND customer_id IS NOT NULL
)
SELECT customer_id, customer_name, count(*) AS invoices, min(full_date) AS oldest_date,
       sum(if(age <= 30, amount, 0)) AS up_to_30,
       sum(if(age BETWEEN 31 AND 60, amount, 0)) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, amount, 0)) AS days_61_90,
       sum(if(age > 90, amount, 0)) AS over_90,
       sum(if(age IS NULL, amount, 0)) AS undated,
       sum(amount) AS pending_total
FROM debts
GROUP BY customer_id, customer_name
