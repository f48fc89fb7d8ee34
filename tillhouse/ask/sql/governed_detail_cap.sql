SELECT row_id, order_id, order_date, product_name, country, revenue, profit
FROM described_lines WHERE profit < 0 ORDER BY profit, row_id LIMIT 100
