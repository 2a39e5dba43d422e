WITH calendar AS MATERIALIZED {{populate_calendar}}
SELECT tabla AS object_name, 'table' AS object_kind, cantidad AS row_count
FROM {{table_row_counts}} WHERE tabla <> 'dim_date'
UNION ALL SELECT 'dim_date', 'table', count(*) FROM calendar
UNION ALL SELECT 'vw_sales_by_month', 'view', count(*)
          FROM (SELECT DISTINCT year_no, month_no FROM fact_sales JOIN calendar USING (date_id))
UNION ALL SELECT 'vw_top_customers', 'view', count(*) FROM {{vw_top_customers}}
UNION ALL SELECT 'vw_pending_payments', 'view', count(*) FROM {{vw_pending_payments}}
UNION ALL SELECT 'vw_top_products', 'view', count(*) FROM {{vw_top_products}}
