WITH with_one_zero AS (
    SELECT * REPLACE (if(country_latitude = 0, 0, country_latitude) AS country_latitude,
                      if(country_longitude = 0, 0, country_longitude) AS country_longitude)
    FROM bronze_region
), cells AS (
    SELECT 'bronze_sales' AS table_name, * FROM (SELECT COLUMNS('^[a-z]')::TEXT FROM bronze_sales)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bronze_customer', * FROM (SELECT COLUMNS('^[a-z]')::TEXT FROM bronze_customer)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bronze_product', * FROM (SELECT COLUMNS('^[a-z]')::TEXT FROM bronze_product)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bronze_region', * FROM (SELECT COLUMNS('^[a-z]')::TEXT FROM with_one_zero)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(data_type = 'VARCHAR', count(*) FILTER (regexp_full_match(value, '\p{Zs}*')), NULL) AS blank_count,
       if(data_type = 'VARCHAR', count(*) FILTER (trim(value) NOT IN ('', value)), NULL) AS padded_count,
       if(data_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('bronze_sales', 'bronze_customer', 'bronze_product', 'bronze_region')
  AND column_name NOT IN ('_load_id', '_row_id')
GROUP BY table_name, column_name, data_type
