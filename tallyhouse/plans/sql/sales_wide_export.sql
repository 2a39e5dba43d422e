SELECT sale_id, invoice_id, customer_id, customer_name, product_id, item_description,
       date_id, full_date, qty, total, status, year_no, month_no
FROM fact_sales
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_date USING (date_id)
