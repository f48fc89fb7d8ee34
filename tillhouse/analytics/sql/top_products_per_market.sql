SELECT market, order_year,
       (row_number() OVER (PARTITION BY market, order_year ORDER BY revenue DESC, product_code))::INT AS position,
       product_code, product_name, revenue, profit
FROM (SELECT market, year(order_date)::INT AS order_year, product_code, product_name, sum(revenue) AS revenue,
             sum(profit) AS profit
      FROM described_lines WHERE order_date IS NOT NULL AND product_code <> 'UNKNOWN' GROUP BY ALL)
QUALIFY position <= 10
