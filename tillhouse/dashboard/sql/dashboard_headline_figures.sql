SELECT sum(revenue) AS revenue, sum(profit) AS profit,
       round(sum(profit) * 1000000 / nullif(sum(revenue) * 100, 0)) / 10000 AS margin,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       round(10000 * count(*) FILTER (profit > 0) / nullif(count(*), 0)) / 100 AS profitable_sales_percentage
FROM fct_sales WHERE order_date IS NOT NULL
