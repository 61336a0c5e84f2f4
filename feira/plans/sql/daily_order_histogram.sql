-- Days per fixed-width bin of daily order count (width 50) and daily order size (width 20).
WITH d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.price, d.ts FROM order_items i JOIN d USING (order_id)),
days AS (SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT order_id) AS DOUBLE) AS n_orders,
                CAST(sum(price) AS DOUBLE) / CAST(count(DISTINCT order_id) AS DOUBLE) AS order_size FROM i GROUP BY 1),
v AS (SELECT 'n_orders' AS metric, 50.0 AS w, n_orders AS x FROM days UNION ALL SELECT 'order_size', 20.0, order_size FROM days),
b AS (SELECT metric, any_value(w) AS w, min(x) AS lo, greatest(1, CAST(ceil((max(x) - min(x)) / any_value(w)) AS INTEGER)) AS nb
      FROM v GROUP BY 1),
c AS (SELECT v.metric, least(CAST(floor((x - lo) / b.w) AS INTEGER), nb - 1) AS bin_index, count(*) AS n
      FROM v JOIN b USING (metric) GROUP BY 1, 2)
SELECT b.metric, CAST(g.i AS INTEGER) AS bin_index, lo + g.i * b.w AS bin_start, lo + (g.i + 1) * b.w AS bin_end,
       coalesce(c.n, 0) AS n_days
FROM b, range(0, b.nb) g(i) LEFT JOIN c ON c.metric = b.metric AND c.bin_index = g.i
