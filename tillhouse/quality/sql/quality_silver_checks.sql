WITH keys(model, column_name, value) AS (
    SELECT 'silver_customer', 'customer_id', list(customer_id) FROM silver_customer
    UNION ALL SELECT 'silver_product', 'product_code', list(product_code) FROM silver_product
    UNION ALL SELECT 'silver_region', 'region_code', list(region_code) FROM silver_region
    UNION ALL SELECT 'silver_sales', 'row_id', list(row_id::TEXT) FROM silver_sales
)
SELECT model, column_name, 'not_null' AS test, 'error' AS severity,
       (SELECT count(*) - count(v) FROM unnest(value) t(v)) AS failures FROM keys
UNION ALL SELECT model, column_name, 'unique', 'error',
       (SELECT count(*) FROM (SELECT v FROM unnest(value) t(v) GROUP BY v HAVING count(v) > 1)) FROM keys
UNION ALL SELECT 'silver_customer', unnest(['marital_status', 'gender', 'is_home_owner']), 'accepted_values', 'error',
       unnest([count(DISTINCT marital_status) FILTER (marital_status NOT IN ('Married', 'Single')),
               count(DISTINCT gender) FILTER (gender NOT IN ('Male', 'Female')),
               count(DISTINCT is_home_owner) FILTER (is_home_owner NOT IN (true, false))]) FROM silver_customer
UNION ALL SELECT 'silver_sales', unnest(['order_id', 'order_date', 'customer_id']), 'not_null', 'error',
       count(*) - unnest([count(order_id), count(order_date), count(customer_id)]) FROM silver_sales
UNION ALL SELECT 'silver_sales', 'segment', 'accepted_values', 'error', count(DISTINCT segment)
       FROM silver_sales WHERE segment NOT IN ('Consumer', 'Corporate', 'Self-Employed')
UNION ALL SELECT 'silver_sales', 'customer_id', 'relationships', 'error', count(customer_id)
       FROM silver_sales ANTI JOIN silver_customer USING (customer_id)
UNION ALL SELECT 'silver_sales', 'product_code', 'relationships', 'warn', count(product_code)
       FROM silver_sales ANTI JOIN silver_product USING (product_code)
UNION ALL SELECT 'silver_sales', 'region_code', 'relationships', 'warn', count(region_code)
       FROM silver_sales ANTI JOIN silver_region USING (region_code)
UNION ALL SELECT 'silver_sales', '*', 'sales_values', 'error', count(*) FROM quality_invalid_sales
