WITH sales AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {{dated_sales}} WHERE customer_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(amount) AS revenue
FROM sales
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
