WITH keys(model, column_name, value) AS (
    SELECT 'dim_customer', 'customer_id', list(customer_id) FROM (
        SELECT customer_id FROM dim_customer
        UNION ALL SELECT customer_id FROM silver_customer WHERE customer_id = 'UNKNOWN')
    UNION ALL SELECT 'dim_product', 'product_code', list(product_code) FROM (
        SELECT product_code FROM dim_product
        UNION ALL SELECT product_code FROM silver_product WHERE product_code = 'UNKNOWN')
    UNION ALL SELECT 'dim_region', 'region_code', list(region_code) FROM (
        SELECT region_code FROM dim_region
        UNION ALL SELECT region_code FROM silver_region WHERE region_code = 'UNKNOWN')
    UNION ALL SELECT 'dim_date', 'date_day', list(date_day::TEXT) FROM dim_date
    UNION ALL SELECT 'fct_sales', 'row_id', list(row_id::TEXT) FROM fct_sales
)
SELECT model, column_name, 'not_null' AS test, 'error' AS severity,
       (SELECT count(*) - count(v) FROM unnest(value) t(v)) AS failures FROM keys
UNION ALL SELECT model, column_name, 'unique', 'error',
       (SELECT count(*) FROM (SELECT v FROM unnest(value) t(v) GROUP BY v HAVING count(v) > 1)) FROM keys
UNION ALL SELECT 'fct_sales', unnest(['order_id', 'order_date']), 'not_null', 'error',
       count(*) - unnest([count(order_id), count(order_date)]) FROM fct_sales
UNION ALL SELECT 'fct_sales', 'order_date', 'relationships', 'error', count(order_date)
       FROM fct_sales ANTI JOIN dim_date ON order_date = date_day
UNION ALL SELECT 'fct_sales', 'customer_id', 'relationships', 'error', count(customer_id)
       FROM fct_sales ANTI JOIN dim_customer USING (customer_id)
UNION ALL SELECT 'fct_sales', 'product_code', 'relationships', 'error', count(product_code)
       FROM fct_sales ANTI JOIN dim_product USING (product_code)
UNION ALL SELECT 'fct_sales', 'region_code', 'relationships', 'error', count(region_code)
       FROM fct_sales ANTI JOIN dim_region USING (region_code)
