SELECT * FROM (
    SELECT row_id,
           if(product_code IN (SELECT product_code FROM cleaned_products WHERE load_id < '1704067200'),
              product_code, 'UNKNOWN') AS old_product_code,
           product_code AS new_product_code,
           if(region_code IN (SELECT region_code FROM cleaned_regions WHERE load_id < '1704067200'),
              region_code, 'UNKNOWN') AS old_region_code,
           region_code AS new_region_code, revenue
    FROM fct_sales
) WHERE old_product_code <> new_product_code OR old_region_code <> new_region_code
