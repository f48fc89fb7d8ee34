WITH earlier AS (
    SELECT DISTINCT ON (row_id) * FROM bronze_sales WHERE _load_id < '1733011200' ORDER BY _load_id DESC, _row_id DESC
), touched AS (
    SELECT order_date AS day
    FROM (SELECT row_id, order_date FROM earlier UNION ALL SELECT row_id, order_date FROM silver_sales) line
    SEMI JOIN bronze_sales new ON line.row_id IS NOT DISTINCT FROM new.row_id AND _load_id >= '1733011200'
)
SELECT *, EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM order_date) AS refreshed FROM mart_sales_daily
