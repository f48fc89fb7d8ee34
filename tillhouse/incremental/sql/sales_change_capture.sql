WITH fresh AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS spellings
    FROM (SELECT DISTINCT row_id, order_date, quantity, sales, discount, profit,
                 nullif(trim(COLUMNS(['order_id', 'customer_id', 'segment', 'region_code', 'product_code'])), '')
          FROM source_sales)
), compared AS (
    SELECT row_id, coalesce(n.sales, 0) - coalesce(o.sales, 0) AS delta,
           concat_ws(',', if(o.order_id IS DISTINCT FROM n.order_id, 'order_id', NULL),
                          if(o.order_date IS DISTINCT FROM n.order_date, 'order_date', NULL),
                          if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
                          if(o.segment IS DISTINCT FROM n.segment, 'segment', NULL),
                          if(o.region_code IS DISTINCT FROM n.region_code, 'region_code', NULL),
                          if(o.product_code IS DISTINCT FROM n.product_code, 'product_code', NULL),
                          if(o.quantity IS DISTINCT FROM n.quantity, 'quantity', NULL),
                          if(o.sales IS DISTINCT FROM n.sales, 'sales', NULL),
                          if(o.discount IS DISTINCT FROM n.discount, 'discount', NULL),
                          if(o.profit IS DISTINCT FROM n.profit, 'profit', NULL)) AS differing,
           CASE WHEN spellings > 1 THEN 'conflict' WHEN o.row_id IS NULL THEN 'insert'
                WHEN n.row_id IS NULL THEN 'delete' WHEN differing <> '' THEN 'update' END AS change_type
    FROM silver_sales o FULL JOIN fresh n USING (row_id)
)
SELECT DISTINCT row_id, change_type, if(change_type = 'update', differing, NULL) AS changed_columns,
       if(change_type = 'conflict', NULL, delta)::DECIMAL(19, 2) AS sales_delta
FROM compared WHERE row_id IS NOT NULL AND change_type IS NOT NULL
