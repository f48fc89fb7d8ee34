SELECT customer_id, first_name, last_name, full_name, gender, marital_status, email_address, annual_income,
       education_level, occupation, is_home_owner, first_day AS first_order_date, last_day AS last_order_date,
       sales_line_count, order_count, product_count AS distinct_products_purchased,
       region_count AS distinct_regions, units_sold AS lifetime_units, revenue AS lifetime_revenue,
       estimated_cost AS lifetime_estimated_cost, profit AS lifetime_profit,
       profit_margin AS lifetime_profit_margin, average_order_value, average_revenue_per_unit
FROM totals_by_grain JOIN dim_customer USING (customer_id)
