SELECT filter_id, sum(revenue) AS revenue, sum(profit) AS profit,
       round(sum(profit) * 1000000 / nullif(sum(revenue) * 100, 0)) / 10000 AS margin,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       round(10000 * count(*) FILTER (profit > 0) / nullif(count(order_date), 0)) / 100 AS profitable_sales_percentage
FROM dashboard_filters chosen
LEFT JOIN described_lines line
       ON order_date BETWEEN start_date AND end_date
      AND (coalesce(chosen.category, '') IN ('', 'All') OR chosen.category = line.category)
      AND (coalesce(chosen.market, '') IN ('', 'All') OR chosen.market = line.market)
      AND (coalesce(chosen.segment, '') IN ('', 'All') OR chosen.segment = line.segment)
GROUP BY filter_id
