-- Orders and percent per stored order status (null statuses left out).
WITH o AS (SELECT DISTINCT order_id, order_status FROM shop_orders WHERE order_status IS NOT NULL),
c AS (SELECT order_status, count(*) AS n_orders FROM o GROUP BY 1)
SELECT order_status, n_orders, 100.0 * (CAST(n_orders AS DOUBLE) / CAST(sum(n_orders) OVER () AS DOUBLE)) AS pct FROM c
