WITH covered AS (SELECT customer_id, order_date, unnest(range(90))::INT AS age,
                        order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_first FROM purchase_days)
SELECT date_day, count(DISTINCT customer_id) FILTER (age < 1) AS active_1d,
       count(DISTINCT customer_id) FILTER (age < 30) AS active_30d, count(DISTINCT customer_id) AS active_90d,
       count(*) FILTER (age = 0 AND is_first) AS new_customers,
       (sum(new_customers) OVER (ORDER BY date_day))::BIGINT AS total_customers
FROM dim_date LEFT JOIN covered ON date_day = order_date + age GROUP BY date_day
