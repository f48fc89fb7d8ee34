SELECT month_start AS month, revenue, profit, profit_margin AS margin
FROM mart_sales_monthly WHERE month_start IS NOT NULL
