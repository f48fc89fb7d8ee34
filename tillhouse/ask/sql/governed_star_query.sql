SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, market, category,
       count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue, sum(profit) AS profit,
       sum(profit) / nullif(sum(revenue), 0) AS margin
FROM described_lines WHERE order_date IS NOT NULL
GROUP BY ALL ORDER BY revenue DESC, year, quarter, market, category LIMIT 100
