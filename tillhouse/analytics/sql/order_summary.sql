SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id, count(*) AS line_count,
       count(DISTINCT product_code) AS product_count, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue,
       sum(profit) AS profit, first(product_code ORDER BY revenue DESC NULLS LAST, product_code) AS top_product_code,
       count(DISTINCT order_date) < 2 AND count(DISTINCT customer_id) < 2 AS is_consistent
FROM fct_sales WHERE order_id IS NOT NULL GROUP BY order_id
