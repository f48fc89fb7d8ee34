WITH RECURSIVE total AS (SELECT count(DISTINCT order_id) AS n FROM basket_items),
grown(order_id, items) AS (
    SELECT DISTINCT order_id, []::TEXT[] FROM basket_items
    UNION ALL
    SELECT order_id, list_append(items, product_code) AS longer
    FROM grown JOIN basket_items USING (order_id)
    WHERE len(items) < 4 AND product_code > coalesce(items[-1], '')
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, (FROM total) / 10000)
),
found AS (SELECT items, count(*) AS order_count FROM grown WHERE len(items) > 0 GROUP BY items)
SELECT array_to_string(items, '|') AS products, len(items)::INT AS set_size, order_count,
       order_count / (FROM total) AS support,
       items NOT IN (SELECT list_concat(items[:i - 1], items[i + 1:])
                     FROM (SELECT items, generate_subscripts(items, 1) AS i FROM found)) AS is_maximal
FROM found
