SELECT * FROM silver_sales WHERE NOT (quantity > 0 AND sales >= 0 AND discount BETWEEN 0 AND 1)
