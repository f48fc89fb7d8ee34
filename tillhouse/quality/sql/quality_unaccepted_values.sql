WITH kept AS (SELECT DISTINCT ON (customer_id) * FROM bronze_customer ORDER BY _load_id DESC, _row_id DESC)
SELECT table_name, column_name, value, count(*) AS row_count
FROM (SELECT 'bronze_sales', 'segment', segment, segment IN ('Consumer', 'Corporate', 'Self-Employed') FROM silver_sales
      UNION ALL SELECT 'bronze_customer', 'marital_status', trim(marital_status) AS v, upper(v) IN ('M', 'S') FROM kept
      UNION ALL SELECT 'bronze_customer', 'gender', trim(gender) AS v, upper(v) IN ('M', 'F') FROM kept
      UNION ALL SELECT 'bronze_customer', 'home_owner', trim(home_owner) AS v, upper(v) IN ('Y', 'N') FROM kept
     ) t(table_name, column_name, value, accepted)
WHERE value <> '' AND NOT accepted GROUP BY ALL
