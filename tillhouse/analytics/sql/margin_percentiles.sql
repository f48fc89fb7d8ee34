WITH sorted AS (
    SELECT grouping(category) = 1 AS is_total, category, count(*) AS n,
           list(profit_margin ORDER BY profit_margin) AS margins,
           count(*) FILTER (profit_margin >= 0.1635) AS good, count(*) FILTER (profit_margin >= 0.4) AS excellent
    FROM described_lines WHERE profit_margin IS NOT NULL GROUP BY ROLLUP (category)
)
SELECT is_total, category, n AS line_count, margins[(10 * n + 99) // 100] AS p10, margins[(25 * n + 99) // 100] AS p25,
       margins[(50 * n + 99) // 100] AS p50, margins[(75 * n + 99) // 100] AS p75, margins[(90 * n + 99) // 100] AS p90,
       good / n AS good_share, excellent / n AS excellent_share
FROM sorted WHERE n > 0
