WITH figures(panel, position, label, value) AS (
    SELECT 'sales_by_month', row_number() OVER (ORDER BY year, month), printf('%d-%02d', year, month), total
    FROM {{sales_by_month}} WHERE year IS NOT NULL AND month IS NOT NULL
    UNION ALL SELECT 'top_customers', position, customer_name, total FROM {{top_customers}}
    UNION ALL SELECT 'pending', 1, 'pending_total', pending_total FROM {{pending_summary}}
    UNION ALL SELECT 'pending', 2, 'debtors', debtors FROM {{pending_summary}}
), digits AS (
    SELECT *, string_split(CAST(abs(value) AS TEXT), '.') AS part,
           ltrim(reverse(regexp_replace(reverse(part[1]), '(...)', '\1.', 'g')), '.') AS pesos
    FROM figures
)
SELECT panel, position, label, value,
       if(panel = 'pending' AND position = 2, part[1] || ' deudores',
          if(value < 0, '-$', '$') || chr(160) || pesos || ',' || part[2]) AS display
FROM digits
