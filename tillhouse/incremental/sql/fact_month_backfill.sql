WITH earlier AS (
    SELECT DISTINCT ON (row_id) * FROM bronze_sales WHERE _load_id < '1704067200' ORDER BY _load_id DESC, _row_id DESC
)
SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
       count(*) FILTER (coalesce(product_code, 'UNKNOWN') = 'UNKNOWN') AS unknown_product_lines,
       sum(sales) AS revenue, sum(profit) AS profit, backfilled
FROM (SELECT false AS backfilled, order_date, trim(product_code) AS code, sales, profit FROM earlier
      UNION ALL SELECT true, order_date, product_code, sales, profit FROM silver_sales)
LEFT JOIN dim_product ON code = product_code
WHERE backfilled = coalesce(order_date BETWEEN '2023-10-01' AND '2024-03-31', false)
GROUP BY ALL
