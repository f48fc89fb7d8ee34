(SELECT DISTINCT ON (customer_id) customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
        * EXCLUDE (customer_id, first_name, last_name, load_id, _row_id, raw_key)
 FROM cleaned_customers WHERE customer_id <> 'UNKNOWN' ORDER BY load_id DESC, _row_id DESC)
UNION ALL BY NAME
SELECT 'UNKNOWN' AS customer_id, 'Unknown' AS first_name, 'Unknown' AS last_name, 'Unknown' AS full_name
