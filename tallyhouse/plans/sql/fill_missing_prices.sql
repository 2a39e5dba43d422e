WITH sales AS MATERIALIZED {{clean_sales}}, offers AS (
    SELECT * FROM sales
    WHERE unit_price > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY item_description, issue_date)
)
SELECT s.row_id, s.total, o.row_id AS source_row_id, o.unit_price AS filled_price,
       round(s.qty * CAST(o.unit_price AS DECIMAL(38, 6)), 2) AS filled_total
FROM sales s
ASOF LEFT JOIN offers o ON s.item_description = o.item_description AND s.issue_date >= o.issue_date
WHERE s.unit_price IS NULL
