-- Every measure of the marts, per day, month, customer, product and region.
SELECT *,
       round(profit * 1000000 / nullif(revenue * 100, 0)) / 10000 AS profit_margin,
       round(discounted * 1000000 / nullif(revenue * 100, 0)) / 10000 AS weighted_average_discount,
       round(revenue * 100 / nullif(order_count, 0)) / 100 AS average_order_value,
       round(revenue * 100 / nullif(units_sold, 0)) / 100 AS average_revenue_per_unit
FROM (
    SELECT CASE 0 WHEN grouping(order_date) THEN 'day' WHEN grouping(month_start) THEN 'month'
                  WHEN grouping(customer_id) THEN 'customer' WHEN grouping(product_code) THEN 'product'
                  ELSE 'region' END AS grain,
           order_date, month_start, customer_id, product_code, region_code,
           count(*) AS sales_line_count, count(*) FILTER (profit < 0) AS unprofitable_line_count,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           count(DISTINCT product_code) AS product_count, count(DISTINCT region_code) AS region_count,
           min(order_date) AS first_day, max(order_date) AS last_day, sum(quantity)::BIGINT AS units_sold,
           sum(COLUMNS(['revenue', 'profit', 'estimated_cost'])), sum(discount * revenue::DECIMAL(30, 2)) AS discounted
    FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM fct_sales)
    GROUP BY GROUPING SETS (order_date, month_start, customer_id, product_code, region_code)
)
