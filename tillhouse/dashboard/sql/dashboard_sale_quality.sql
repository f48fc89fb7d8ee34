SELECT sale_quality, count(*) AS sales_count, sum(revenue) AS revenue, sum(profit) AS profit
FROM graded_lines GROUP BY ALL
