WITH page AS (SELECT *, strftime(order_date, '%Y-%m-01') AS month FROM graded_lines
              WHERE year(order_date) IN (2023, 2024) AND segment = 'Consumer')
SELECT panel, place::INT AS position, label, revenue, profit
FROM (
    SELECT 'kpis' AS panel, 1 AS place, NULL AS label, sum(revenue) AS revenue, sum(profit) AS profit FROM page
    UNION ALL
    SELECT 'monthly', row_number() OVER (ORDER BY month), month, sum(revenue), sum(profit) FROM page GROUP BY month
    UNION ALL
    SELECT 'quality', row_number() OVER (ORDER BY count(*) DESC, sale_quality), sale_quality, sum(revenue), sum(profit)
    FROM page GROUP BY sale_quality
    UNION ALL
    SELECT 'products', row_number() OVER (ORDER BY sum(revenue) DESC, product_code) AS place, product_code,
           sum(revenue), sum(profit)
    FROM page GROUP BY product_code QUALIFY place <= 30
    UNION ALL
    SELECT 'regions', row_number() OVER (ORDER BY sum(revenue) DESC, market, country) AS place, country,
           sum(revenue), sum(profit)
    FROM page GROUP BY market, country QUALIFY place <= 25
    UNION ALL
    SELECT 'discounts', row_number() OVER (ORDER BY band_order), discount_band, sum(revenue), sum(profit)
    FROM page GROUP BY band_order, discount_band
)
