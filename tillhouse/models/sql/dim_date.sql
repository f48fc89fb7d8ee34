SELECT d::DATE AS date_day, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month_number,
       monthname(d) AS month_name, weekofyear(d)::INT AS week_number, day(d)::INT AS day_of_month,
       dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM (SELECT min(order_date) + unnest(range(max(order_date) - min(order_date) + 1))::INT AS d FROM silver_sales)
