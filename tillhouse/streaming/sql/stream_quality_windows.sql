SELECT load_day - back::INT AS window_start, count(*) AS row_count,
       count(*) FILTER (NOT (quantity > 0 AND sales >= 0 AND discount BETWEEN 0 AND 1)) AS invalid_rows,
       count(*) FILTER (row_id IS NULL OR order_date IS NULL
                        OR coalesce(trim(order_id), '') = '' OR coalesce(trim(customer_id), '') = '')
           AS incomplete_rows,
       count(*) FILTER (trim(product_code) <> '' AND listed IS NULL) AS orphan_product_rows,
       invalid_rows * 100 > row_count AS alert
FROM (SELECT *, unnest(range(7)) AS back FROM bronze_sales JOIN load_days ON _load_id = load_id)
LEFT JOIN (SELECT DISTINCT product_code AS listed FROM silver_product) ON trim(product_code) = listed
GROUP BY window_start
