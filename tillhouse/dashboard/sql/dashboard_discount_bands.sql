SELECT discount_band, band_order, count(*) AS sales_count, sum(revenue) AS revenue, sum(profit) AS profit,
       round(sum(profit) * 1000000 / nullif(sum(revenue) * 100, 0)) / 10000 AS margin
FROM graded_lines GROUP BY ALL
