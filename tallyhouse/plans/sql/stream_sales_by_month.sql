SELECT year_no AS year, month_no AS month, count(*) AS sales, sum(total) AS total
FROM fact_sales JOIN dim_date USING (date_id)
GROUP BY year_no, month_no
