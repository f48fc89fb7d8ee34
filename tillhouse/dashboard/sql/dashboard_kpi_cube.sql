SELECT grouping(order_year, category, market, segment)::INT AS rolled_up, order_year, category, market, segment,
       count(*) AS sales_count, sum(revenue) AS revenue, sum(profit) AS profit,
       round(sum(profit) * 1000000 / nullif(sum(revenue) * 100, 0)) / 10000 AS margin,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       round(10000 * count(*) FILTER (profit > 0) / count(*)) / 100 AS profitable_sales_percentage
FROM (SELECT *, year(order_date)::INT AS order_year FROM described_lines WHERE order_date IS NOT NULL)
GROUP BY CUBE (order_year, category, market, segment)
HAVING count(*) > 0
