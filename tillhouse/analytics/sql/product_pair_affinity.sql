WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_code) AS n FROM basket_items)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS pair_orders, a.n AS orders_a,
       b.n AS orders_b, count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.n, b.n HAVING count(*) >= 3
