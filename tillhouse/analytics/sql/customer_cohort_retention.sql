WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fct_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(sum(revenue)) OVER so_far, 0) / cohort_size AS value_per_customer
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset)
