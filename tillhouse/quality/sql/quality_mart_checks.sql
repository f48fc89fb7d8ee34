WITH required(model, names, keys, filled) AS (
    SELECT 'mart_sales_daily', ['order_date', 'order_count', 'revenue'], list(order_date::TEXT),
           [count(order_date), count(order_count), count(revenue)] FROM mart_sales_daily
    UNION ALL SELECT 'mart_sales_monthly', ['month_start', 'revenue', 'profit'], list(month_start::TEXT),
           [count(month_start), count(revenue), count(profit)] FROM mart_sales_monthly
    UNION ALL SELECT 'mart_customer_360', ['customer_id', 'lifetime_revenue', 'order_count'], list(customer_id),
           [count(customer_id), count(lifetime_revenue), count(order_count)] FROM mart_customer_360
    UNION ALL SELECT 'mart_product_performance', ['product_code', 'revenue', 'units_sold'], list(product_code),
           [count(product_code), count(revenue), count(units_sold)] FROM mart_product_performance
    UNION ALL SELECT 'mart_region_performance', ['region_code', 'revenue', 'order_count'], list(region_code),
           [count(region_code), count(revenue), count(order_count)] FROM mart_region_performance
)
SELECT model, unnest(names) AS column_name, 'not_null' AS test, 'error' AS severity,
       coalesce(len(keys), 0) - unnest(filled) AS failures FROM required
UNION ALL SELECT model, names[1], 'unique', 'error',
       (SELECT count(*) FROM (SELECT v FROM unnest(keys) t(v) GROUP BY v HAVING count(v) > 1)) FROM required
UNION ALL SELECT 'mart_customer_360', 'customer_id', 'relationships', 'error', count(customer_id)
       FROM mart_customer_360 ANTI JOIN dim_customer USING (customer_id)
UNION ALL SELECT 'mart_product_performance', 'product_code', 'relationships', 'error', count(product_code)
       FROM mart_product_performance ANTI JOIN dim_product USING (product_code)
UNION ALL SELECT 'mart_region_performance', 'region_code', 'relationships', 'error', count(region_code)
       FROM mart_region_performance ANTI JOIN dim_region USING (region_code)
