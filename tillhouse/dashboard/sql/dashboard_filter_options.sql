SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY value))::INT AS position
FROM (SELECT 'category' AS filter_name, category AS value FROM dim_product WHERE product_code <> 'UNKNOWN'
      UNION SELECT 'market', market FROM dim_region WHERE region_code <> 'UNKNOWN'
      UNION SELECT 'segment', segment FROM fct_sales)
WHERE value IS NOT NULL
