SELECT dim_product.*, sales_line_count, order_count, customer_count, units_sold, revenue, estimated_cost,
       profit, profit_margin, average_revenue_per_unit, weighted_average_discount,
       first_day AS first_sale_date, last_day AS last_sale_date
FROM totals_by_grain JOIN dim_product USING (product_code)
