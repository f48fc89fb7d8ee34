SELECT order_date, segment, count(*) AS sales_line_count, sum(quantity)::BIGINT AS units_sold, sum(sales) AS revenue,
       sum(profit) AS profit, count(*) FILTER (profit < 0) AS unprofitable_line_count
FROM silver_sales GROUP BY ALL
