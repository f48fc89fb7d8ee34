SELECT silver_sales.*, first_load_id
FROM silver_sales
JOIN (SELECT row_id AS id, min(_load_id) AS first_load_id FROM bronze_sales GROUP BY ALL)
    ON row_id IS NOT DISTINCT FROM id
