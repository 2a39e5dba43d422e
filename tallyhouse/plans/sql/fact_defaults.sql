SELECT sale_id, invoice_id,
       coalesce(nullif(f.customer_id, ''), 'C-50d8b4a941c26b89') AS customer_id,
       product_id, date_id, coalesce(f.qty, 0) AS qty, coalesce(f.total, 0) AS total,
       coalesce(nullif(f.status, ''), 'pending') AS status,
       coalesce(f.customer_id, '') = '' OR f.qty IS NULL OR f.total IS NULL
           OR coalesce(f.status, '') = '' AS was_changed
FROM fact_sales f
