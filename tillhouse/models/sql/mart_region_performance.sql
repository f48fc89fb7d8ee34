SELECT region_code, city, state, country, region, market, country_latitude, country_longitude,
       sales_line_count, order_count, customer_count, product_count AS distinct_products_sold, units_sold,
       revenue, estimated_cost, profit, profit_margin, average_order_value, weighted_average_discount,
       first_day AS first_sale_date, last_day AS last_sale_date
FROM totals_by_grain JOIN dim_region USING (region_code)
