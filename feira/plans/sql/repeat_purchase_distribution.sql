-- People by number of delivered orders, with percent of all people.
WITH d AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_status = 'delivered'),
o AS (SELECT DISTINCT d.order_id, d.customer_id FROM order_items i JOIN d USING (order_id)),
p AS (SELECT b.customer_unique_id, count(*) AS order_count FROM o JOIN buyers b USING (customer_id) GROUP BY 1),
c AS (SELECT order_count, count(*) AS n_customers FROM p GROUP BY 1)
SELECT order_count, n_customers, 100.0 * (CAST(n_customers AS DOUBLE) / CAST(sum(n_customers) OVER () AS DOUBLE)) AS pct FROM c
