SELECT attribute, value, count(DISTINCT customer_id) AS customers, count(DISTINCT fct_sales.customer_id) AS buyers,
       count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue, sum(profit) AS profit,
       round(sum(profit) * 1000000 / nullif(sum(revenue) * 100, 0)) / 10000 AS margin
FROM (SELECT customer_id,
             unnest(['gender', 'marital_status', 'education_level', 'occupation', 'is_home_owner', 'birth_decade'])
                 AS attribute,
             unnest([gender, marital_status, education_level, occupation, is_home_owner::TEXT,
                     (year(birth_date) // 10 * 10)::TEXT]) AS value
      FROM dim_customer WHERE customer_id <> 'UNKNOWN')
LEFT JOIN fct_sales USING (customer_id) GROUP BY attribute, value
