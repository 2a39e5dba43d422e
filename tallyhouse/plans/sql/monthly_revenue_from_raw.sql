WITH dates AS (
    SELECT unnest([issue_date, legacy_date]) AS day, unnest([false, true]) AS is_legacy,
           coalesce(total, 0) AS amount
    FROM {{kept_rows}}
)
SELECT year(day) AS year, month(day) AS month,
       count(*) FILTER (NOT is_legacy) AS invoices, sum(if(is_legacy, 0, amount)) AS total,
       count(*) FILTER (is_legacy) AS legacy_invoices, sum(if(is_legacy, amount, 0)) AS legacy_total
FROM dates
WHERE day IS NOT NULL
GROUP BY ALL
