WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM purchase_days
)
SELECT customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
       max(gap)::INT AS longest_gap_days, count(*) FILTER (gap > 180) AS comebacks,
       max(max(order_date)) OVER () - max(order_date) > 180 AS is_lapsed
FROM gaps GROUP BY customer_id
