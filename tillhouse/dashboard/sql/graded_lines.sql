-- The dated lines with their sale quality and discount band. The first rule that holds applies.
SELECT *,
       CASE WHEN profit <= 0 THEN 'Unprofitable'
            WHEN profit_margin >= 0.4 THEN 'Excellent'
            WHEN profit_margin >= 0.1635 THEN 'Good'
            ELSE 'Low margin' END AS sale_quality,
       CASE WHEN discount = 0 THEN 1
            WHEN discount <= 0.1 THEN 2
            WHEN discount <= 0.2 THEN 3
            WHEN discount <= 0.4 THEN 4
            ELSE 5 END AS band_order,
       ['No discount', '1-10%', '11-20%', '21-40%', 'Over 40%'][band_order] AS discount_band
FROM described_lines WHERE order_date IS NOT NULL
