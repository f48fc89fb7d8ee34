WITH months AS (
    SELECT category, subcategory, date_trunc('month', order_date)::DATE AS month_start, sum(revenue) AS revenue
    FROM described_lines WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT now.*, earlier.revenue AS prior_year_revenue,
       round((now.revenue - earlier.revenue) * 1000000 / nullif(earlier.revenue * 100, 0)) / 10000 AS growth,
       round(now.revenue * 1000000 / nullif(sum(now.revenue) OVER whole_category * 100, 0)) / 10000 AS category_share
FROM months now
LEFT JOIN months earlier
       ON earlier.category IS NOT DISTINCT FROM now.category
      AND earlier.subcategory IS NOT DISTINCT FROM now.subcategory
      AND earlier.month_start + INTERVAL 1 YEAR = now.month_start
WINDOW whole_category AS (PARTITION BY now.category, now.month_start)
