SELECT customer_id, (max(last_order_date) OVER () - last_order_date)::INT AS recency_days,
       order_count, lifetime_revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM mart_customer_360 WHERE last_order_date IS NOT NULL AND lifetime_revenue IS NOT NULL
