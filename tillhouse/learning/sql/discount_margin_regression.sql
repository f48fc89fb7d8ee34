SELECT category, subcategory, line_count, mean_margin - slope * mean_discount AS intercept, slope, r_squared,
       if(slope < 0, -intercept / slope, NULL) AS break_even_discount
FROM (SELECT category, subcategory, count(*) AS line_count,
             avg(profit_margin) AS mean_margin, avg(discount) AS mean_discount,
             CASE WHEN count(DISTINCT discount) < 2 THEN NULL WHEN count(DISTINCT profit_margin) < 2 THEN 0
                  ELSE regr_slope(profit_margin, discount) END AS slope,
             if(count(DISTINCT discount) > 1 AND count(DISTINCT profit_margin) > 1,
                corr(profit_margin, discount) ** 2, NULL) AS r_squared
      FROM described_lines WHERE revenue > 0 AND profit_margin IS NOT NULL AND discount BETWEEN 0 AND 1
      GROUP BY category, subcategory)
