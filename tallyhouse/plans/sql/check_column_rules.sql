WITH tests(table_name, test) AS (
    SELECT 'dim_customer', unnest([('customer_name', 'required', customer_name IS NULL),
                                   ('customer_id', 'width', length(customer_id) > 50),
                                   ('customer_name', 'width', length(customer_name) > 200)])
    FROM dim_customer
    UNION ALL SELECT 'dim_product', ('item_description', 'required', item_description IS NULL) FROM dim_product
    UNION ALL SELECT 'dim_date', ('full_date', 'required', full_date IS NULL) FROM dim_date
    UNION ALL
    SELECT 'fact_sales', unnest([('customer_id', 'required', customer_id IS NULL),
                                 ('product_id', 'required', product_id IS NULL),
                                 ('date_id', 'required', date_id IS NULL),
                                 ('qty', 'required', qty IS NULL),
                                 ('total', 'required', total IS NULL),
                                 ('status', 'required', status IS NULL),
                                 ('customer_id', 'width', length(customer_id) > 50),
                                 ('status', 'width', length(status) > 50),
                                 ('total', 'range', abs(total) >= 100000000)])
    FROM fact_sales
)
SELECT table_name, test[1] AS column_name, test[2] AS rule,
       count(*) AS checked_rows, count(*) FILTER (test[3]) AS violations
FROM tests
GROUP BY ALL
