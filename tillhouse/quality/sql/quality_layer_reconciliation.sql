WITH totals AS (
    SELECT model, coalesce(n, 0)::BIGINT AS line_count, coalesce(u, 0)::BIGINT AS units,
           coalesce(r, 0) AS revenue, coalesce(p, 0) AS profit
    FROM (SELECT 'silver_sales', count(*), sum(quantity), sum(sales), sum(profit) FROM silver_sales
          UNION ALL SELECT 'fct_sales', count(*), sum(quantity), sum(revenue), sum(profit) FROM fct_sales
          UNION ALL SELECT 'mart_sales_daily', sum(sales_line_count), sum(units_sold), sum(revenue), sum(profit)
                    FROM mart_sales_daily
          UNION ALL SELECT 'mart_sales_monthly', sum(sales_line_count), sum(units_sold), sum(revenue), sum(profit)
                    FROM mart_sales_monthly
          UNION ALL SELECT 'mart_customer_360', sum(sales_line_count), sum(lifetime_units), sum(lifetime_revenue),
                           sum(lifetime_profit) FROM mart_customer_360
          UNION ALL SELECT 'mart_product_performance', sum(sales_line_count), sum(units_sold), sum(revenue), sum(profit)
                    FROM mart_product_performance
          UNION ALL SELECT 'mart_region_performance', sum(sales_line_count), sum(units_sold), sum(revenue), sum(profit)
                    FROM mart_region_performance) t(model, n, u, r, p)
)
SELECT own.*, silver.line_count - own.line_count AS missing_lines, silver.revenue - own.revenue AS missing_revenue,
       missing_lines = 0 AND missing_revenue = 0 AND silver.units = own.units AND silver.profit = own.profit AS balanced
FROM totals own JOIN totals silver ON silver.model = 'silver_sales'
