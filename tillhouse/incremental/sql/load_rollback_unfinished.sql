SELECT table_name, key_value, max(_load_id) AS dropped_load_id, max(load_id) AS restored_load_id,
       if(restored_load_id IS NULL, 'removed', 'reverted') AS outcome
FROM (SELECT 'bronze_sales' AS table_name, row_id::TEXT AS key_value, _load_id FROM bronze_sales
      UNION ALL SELECT 'bronze_customer', customer_id, _load_id FROM bronze_customer
      UNION ALL SELECT 'bronze_product', product_code, _load_id FROM bronze_product
      UNION ALL SELECT 'bronze_region', region_code, _load_id FROM bronze_region)
LEFT JOIN bronze_loads ON _load_id = load_id
GROUP BY table_name, key_value HAVING dropped_load_id IS DISTINCT FROM restored_load_id
