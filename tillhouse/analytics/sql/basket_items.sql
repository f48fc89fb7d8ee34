-- The known products of each order, each once.
SELECT DISTINCT order_id, product_code FROM fct_sales WHERE order_id IS NOT NULL AND product_code <> 'UNKNOWN'
