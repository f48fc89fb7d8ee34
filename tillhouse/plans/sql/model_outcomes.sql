-- What each model would hold and fail if it were built, and all the models upstream of it.
SELECT model, if(model LIKE 'silver%', 'silver', 'gold') AS layer, upstream, row_count
FROM (SELECT 'silver_customer', []::TEXT[], count(*) FROM silver_customer
      UNION ALL SELECT 'silver_product', [], count(*) FROM silver_product
      UNION ALL SELECT 'silver_region', [], count(*) FROM silver_region
      UNION ALL SELECT 'silver_sales', [], count(*) FROM silver_sales
      UNION ALL SELECT 'dim_customer', ['silver_customer'], count(*) FROM dim_customer
      UNION ALL SELECT 'dim_product', ['silver_product'], count(*) FROM dim_product
      UNION ALL SELECT 'dim_region', ['silver_region'], count(*) FROM dim_region
      UNION ALL SELECT 'dim_date', ['silver_sales'], count(*) FROM dim_date
      UNION ALL
      SELECT model, ['silver_sales', 'silver_product', 'silver_region'] || more, n
      FROM (SELECT 'fct_sales', []::TEXT[], count(*) FROM fct_sales
            UNION ALL SELECT 'mart_sales_daily', ['fct_sales'], count(*) FROM mart_sales_daily
            UNION ALL SELECT 'mart_sales_monthly', ['fct_sales'], count(*) FROM mart_sales_monthly
            UNION ALL SELECT 'mart_customer_360', ['fct_sales', 'dim_customer', 'silver_customer'], count(*)
                      FROM mart_customer_360
            UNION ALL SELECT 'mart_product_performance', ['fct_sales', 'dim_product'], count(*)
                      FROM mart_product_performance
            UNION ALL SELECT 'mart_region_performance', ['fct_sales', 'dim_region'], count(*)
                      FROM mart_region_performance) t(model, more, n)
     ) t(model, upstream, row_count)
