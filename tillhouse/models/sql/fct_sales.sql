SELECT row_id, order_id, order_date, customer_id,
       if(product_code IN (SELECT product_code FROM silver_product), product_code, 'UNKNOWN') AS product_code,
       if(region_code IN (SELECT region_code FROM silver_region), region_code, 'UNKNOWN') AS region_code,
       segment, quantity, sales AS revenue, discount, profit, estimated_cost, profit_margin
FROM silver_sales
