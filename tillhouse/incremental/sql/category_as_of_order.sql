SELECT coalesce(known, ['Unknown'])[1] AS category_then, category AS category_now, count(*) AS line_count,
       sum(revenue) AS revenue, sum(profit) AS profit
FROM (SELECT *, (SELECT first([v.category] ORDER BY finished_utc DESC, load_id DESC, _row_id DESC)
                 FROM cleaned_products v JOIN load_days USING (load_id)
                 WHERE v.product_code = line.product_code AND v.product_code <> 'UNKNOWN'
                   AND load_day <= line.order_date) AS known
      FROM described_lines line)
GROUP BY ALL
