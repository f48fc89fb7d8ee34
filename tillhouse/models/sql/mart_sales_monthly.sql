SELECT month_start, year(month_start)::INT AS order_year, month(month_start)::INT AS order_month,
       sales_line_count, order_count, customer_count, units_sold, revenue, estimated_cost, profit,
       profit_margin, weighted_average_discount,
       round((revenue - lag(revenue) OVER months) * 1000000 / nullif(lag(revenue) OVER months * 100, 0)) / 10000
           AS month_over_month_revenue_growth,
       round((profit - lag(profit) OVER months) * 1000000 / nullif(abs(lag(profit) OVER months) * 100, 0)) / 10000
           AS month_over_month_profit_growth
FROM totals_by_grain WHERE grain = 'month'
WINDOW months AS (ORDER BY month_start NULLS LAST)
