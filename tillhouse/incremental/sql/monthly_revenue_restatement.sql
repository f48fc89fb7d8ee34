WITH listed AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start
    FROM bronze_sales JOIN load_days ON _load_id = load_id
), judged AS (
    SELECT month_start, sales, month_start + INTERVAL '1 month 1 day' AS closes,
           finished_utc < closes AND coalesce(replaced_at >= closes, true) AS reported, replaced_at IS NULL AS final
    FROM (SELECT *, (SELECT min(later.finished_utc) FROM listed later
                     WHERE later.row_id IS NOT DISTINCT FROM own.row_id
                       AND (later._load_id, later._row_id) > (own._load_id, own._row_id)) AS replaced_at
          FROM (SELECT DISTINCT * FROM listed) own)
)
SELECT month_start, count(*) FILTER (reported) AS reported_lines, count(*) FILTER (final) AS final_lines,
       coalesce(sum(sales) FILTER (reported), 0) AS reported_revenue,
       coalesce(sum(sales) FILTER (final), 0) AS final_revenue, final_revenue - reported_revenue AS revenue_change
FROM judged WHERE month_start IS NOT NULL AND (reported OR final) GROUP BY month_start
