SELECT column_name, key_value, if(column_name = 'customer_id', 'error', 'warn') AS severity, count(*) AS line_count,
       sum(sales) AS revenue, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (SELECT 'customer_id', customer_id, sales, order_date
      FROM silver_sales ANTI JOIN silver_customer USING (customer_id)
      UNION ALL
      SELECT 'product_code', product_code, sales, order_date
      FROM silver_sales ANTI JOIN silver_product USING (product_code)
      UNION ALL
      SELECT 'region_code', region_code, sales, order_date
      FROM silver_sales ANTI JOIN silver_region USING (region_code)
     ) t(column_name, key_value, sales, order_date)
WHERE key_value IS NOT NULL GROUP BY ALL
