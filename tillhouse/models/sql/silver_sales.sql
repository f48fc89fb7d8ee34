SELECT row_id, nullif(trim(order_id), '') AS order_id, order_date,
       date_trunc('month', order_date)::DATE AS order_month, year(order_date)::INT AS order_year,
       nullif(trim(customer_id), '') AS customer_id, nullif(trim(segment), '') AS segment,
       nullif(trim(region_code), '') AS region_code, nullif(trim(product_code), '') AS product_code,
       quantity, sales, discount, profit, (sales::DECIMAL(19, 2) - profit)::DECIMAL(19, 2) AS estimated_cost,
       -- Dividing whole numbers keeps ties exact, here and in all other definitions.
       round(profit::DECIMAL(38, 2) * 1000000 / nullif(sales::DECIMAL(38, 2) * 100, 0)) / 10000 AS profit_margin,
       _load_id AS load_id
FROM (SELECT DISTINCT ON (row_id) * FROM bronze_sales ORDER BY _load_id DESC, _row_id DESC)
