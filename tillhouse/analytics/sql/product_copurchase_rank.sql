WITH RECURSIVE links AS (
    SELECT a.product_code AS source, b.product_code AS target, count(*) AS weight
    FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_code <> b.product_code GROUP BY ALL
),
nodes AS (
    SELECT source, count(*) AS neighbours, sum(weight)::BIGINT AS strength, count(*) OVER () AS n
    FROM links GROUP BY source
),
scores(source, score, step) AS (
    SELECT source, 1 / n, 0 FROM nodes
    UNION ALL
    SELECT target, 0.15 / n + 0.85 * sum(score * weight / strength), step + 1
    FROM scores JOIN nodes USING (source) JOIN links USING (source) WHERE step < 10 GROUP BY target, n, step
)
SELECT source AS product_code, neighbours, strength, score FROM nodes JOIN scores USING (source) WHERE step = 10
