-- Top and bottom five categories per metric (revenue, orders, order size) and the metric's mean.
WITH d AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.* FROM order_items i JOIN d USING (order_id)),
c AS (SELECT p.product_category_name AS cat, CAST(sum(price) AS DOUBLE) AS revenue,
             CAST(count(DISTINCT order_id) AS DOUBLE) AS n_orders
      FROM i JOIN products p USING (product_id) WHERE p.product_category_name IS NOT NULL GROUP BY 1),
long AS (SELECT cat, 'revenue' AS metric, revenue AS value FROM c
         UNION ALL SELECT cat, 'n_orders', n_orders FROM c
         UNION ALL SELECT cat, 'order_size', revenue / n_orders FROM c),
m AS (SELECT metric, avg(value) AS metric_mean FROM long GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, cat) AS top_rk,
                row_number() OVER (PARTITION BY metric ORDER BY value ASC, cat) AS bottom_rk FROM long)
SELECT metric, 'top' AS side, CAST(top_rk AS INTEGER) AS rank, cat AS product_category_name, value, metric_mean
FROM r JOIN m USING (metric) WHERE top_rk <= 5
UNION ALL
SELECT metric, 'bottom', CAST(bottom_rk AS INTEGER), cat, value, metric_mean FROM r JOIN m USING (metric) WHERE bottom_rk <= 5
