SELECT _load_id AS load_id, count(*) AS row_count, count(DISTINCT row_id) AS line_count, sum(sales) AS sales,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (SELECT DISTINCT * FROM bronze_sales) GROUP BY ALL
