WITH calendar AS (SELECT min(load_day) + unnest(range(max(load_day) - min(load_day) + 1))::INT AS day FROM load_days),
     delivered AS (SELECT DISTINCT * FROM bronze_sales JOIN load_days ON _load_id = load_id)
SELECT *, (load_day - newest_order_date)::INT AS staleness_days
FROM (SELECT day AS load_day, (SELECT count(*) FROM load_days WHERE load_day = day) AS load_count,
             (SELECT count(*) FROM delivered WHERE load_day = day) AS sales_rows,
             (SELECT count(*) FROM delivered WHERE load_day = day AND order_date < day - 1) AS late_rows,
             max((SELECT max(order_date) FROM delivered WHERE load_day = day)) OVER (ORDER BY day) AS newest_order_date
      FROM calendar)
