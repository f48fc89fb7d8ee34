SELECT order_date, year(order_date)::INT AS year, month(order_date)::INT AS month,
       dayofweek(order_date)::INT AS day_of_week, sales_line_count, order_count, customer_count, units_sold,
       revenue, estimated_cost, profit, profit_margin, weighted_average_discount, unprofitable_line_count
FROM totals_by_grain WHERE grain = 'day'
