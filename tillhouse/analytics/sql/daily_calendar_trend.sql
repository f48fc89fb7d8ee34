WITH sold AS (
    SELECT market, order_date, sum(revenue) AS amount FROM described_lines WHERE order_date IS NOT NULL GROUP BY ALL
), every_day AS (
    SELECT market, unnest((SELECT list(date_day) FROM dim_date)) AS date_day FROM (SELECT DISTINCT market FROM sold)
), totals AS (
    SELECT every_day.market, date_day,
           coalesce(sum(amount) FILTER (order_date = date_day), 0) AS revenue,
           coalesce(sum(amount) FILTER (date_day - order_date < 7), 0) AS revenue_7d,
           coalesce(sum(amount) FILTER (date_day - order_date < 28), 0) AS revenue_28d,
           coalesce(sum(amount) FILTER (year(order_date) = year(date_day)), 0) AS revenue_ytd,
           coalesce(sum(amount) FILTER (date_day - order_date BETWEEN 1 AND 28), 0) AS base
    FROM every_day
    LEFT JOIN sold ON every_day.market IS NOT DISTINCT FROM sold.market AND date_day - order_date BETWEEN 0 AND 365
    GROUP BY every_day.market, date_day
)
SELECT * EXCLUDE (base),
       base > 0 AND 28 * revenue > 3 * base AND date_day >= (SELECT min(date_day) + 28 FROM dim_date) AS is_spike
FROM totals
