WITH incoming AS MATERIALIZED {{incoming_facts}}
SELECT *, 'inserted' AS outcome FROM {{load_skip_loaded}}
UNION ALL
SELECT * EXCLUDE (created_at), 'unchanged' FROM fact_sales ANTI JOIN incoming USING (invoice_id)
UNION ALL
SELECT sale_id, i.* EXCLUDE (place),
       if((f.customer_id, f.product_id, f.date_id, f.qty, f.total, f.status) IS DISTINCT FROM
          (i.customer_id, i.product_id, i.date_id, i.qty, i.total, i.status), 'updated', 'unchanged')
FROM fact_sales f JOIN incoming i ON f.invoice_id = i.invoice_id
