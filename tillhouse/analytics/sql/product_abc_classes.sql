SELECT product_code, revenue, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS cumulative_revenue,
       cumulative_revenue / sum(revenue) OVER () AS cumulative_share,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM mart_product_performance WHERE revenue > 0 AND product_code <> 'UNKNOWN'
WINDOW ranking AS (ORDER BY revenue DESC, product_code)
