WITH keys AS (
    SELECT sale_id, total, unnest(['customer_id', 'product_id', 'date_id']) AS key_column,
           unnest([customer_id IS NULL, product_id IS NULL, date_id IS NULL]) AS is_missing
    FROM fact_sales
)
SELECT key_column,
       CASE WHEN is_missing THEN 'missing' WHEN key_value IS NULL THEN 'matched' ELSE 'unknown' END
           AS coverage,
       count(*) AS sales, coalesce(sum(total), 0) AS revenue
FROM keys LEFT JOIN {{check_foreign_keys}} USING (sale_id, key_column)
GROUP BY ALL
