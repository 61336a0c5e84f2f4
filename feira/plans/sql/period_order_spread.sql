-- Box statistics of daily order counts per day period.
WITH d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, d.ts FROM order_items i JOIN d USING (order_id)),
s AS (SELECT CAST(ts AS DATE) AS day,
             CASE WHEN hour(ts) BETWEEN 5 AND 11 THEN 'Morning' WHEN hour(ts) BETWEEN 12 AND 16 THEN 'Afternoon'
                  WHEN hour(ts) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS purchase_time,
             CAST(count(DISTINCT order_id) AS DOUBLE) AS v
      FROM i GROUP BY 1, 2),
q AS (SELECT purchase_time, count(*) AS n_days, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM s GROUP BY 1)
SELECT q.purchase_time, n_days, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN s USING (purchase_time) GROUP BY q.purchase_time, n_days, q1, median, q3
