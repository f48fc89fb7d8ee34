SELECT table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'missing' WHEN key_value = 'UNKNOWN' THEN 'reserved'
            ELSE 'collision' END AS problem,
       count(DISTINCT [spelling]) AS spellings, count(*) AS bronze_rows, max(load_id) AS latest_load_id
FROM (SELECT 'bronze_customer', customer_id, raw_key, load_id FROM cleaned_customers
      UNION ALL SELECT 'bronze_product', product_code, raw_key, load_id FROM cleaned_products
      UNION ALL SELECT 'bronze_region', region_code, raw_key, load_id FROM cleaned_regions
     ) t(table_name, key_value, spelling, load_id)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR key_value = 'UNKNOWN' OR spellings > 1
