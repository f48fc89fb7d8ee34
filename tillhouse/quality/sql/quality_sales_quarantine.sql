SELECT row_id,
       nullif(concat_ws(',',
           if(row_id IS NULL, 'null_row_id', NULL),
           if(order_id IS NULL, 'null_order_id', NULL),
           if(order_date IS NULL, 'null_order_date', NULL),
           if(line.customer_id IS NULL, 'null_customer_id', NULL),
           if(line.customer_id IS DISTINCT FROM customer.customer_id, 'unknown_customer', NULL),
           if(segment NOT IN ('Consumer', 'Corporate', 'Self-Employed'), 'bad_segment', NULL),
           if(quantity <= 0, 'bad_quantity', NULL),
           if(sales < 0, 'bad_sales', NULL),
           if(discount NOT BETWEEN 0 AND 1, 'bad_discount', NULL)), '') AS errors,
       nullif(concat_ws(',',
           if(line.product_code IS DISTINCT FROM product.product_code, 'unknown_product', NULL),
           if(line.region_code IS DISTINCT FROM place.region_code, 'unknown_region', NULL)), '') AS warnings,
       errors IS NOT NULL AS quarantined
FROM silver_sales line
LEFT JOIN (SELECT DISTINCT customer_id FROM silver_customer) customer USING (customer_id)
LEFT JOIN (SELECT DISTINCT product_code FROM silver_product) product USING (product_code)
LEFT JOIN (SELECT DISTINCT region_code FROM silver_region) place USING (region_code)
