WITH priced AS (
    SELECT * FROM {{clean_sales}} WHERE item_description IS NOT NULL AND unit_price > 0
), products AS (
    SELECT item_description, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
           count(*) AS priced_rows
    FROM priced
    GROUP BY item_description
)
SELECT row_id, item_description, unit_price, median_price, priced_rows,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN products USING (item_description)
WHERE unit_price >= CAST(10 AS HUGEINT) * median_price OR CAST(10 AS HUGEINT) * unit_price <= median_price
