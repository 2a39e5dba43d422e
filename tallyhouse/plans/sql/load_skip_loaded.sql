SELECT (SELECT coalesce(max(sale_id), 0) FROM fact_sales) + row_number() OVER (ORDER BY place) AS sale_id,
       * EXCLUDE (place)
FROM {{incoming_facts}} ANTI JOIN fact_sales USING (invoice_id)
