-- Orders, revenue and order size for every purchase day, with its week part.
WITH d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.price, d.ts FROM order_items i JOIN d USING (order_id))
SELECT CAST(ts AS DATE) AS purchase_date,
       CASE WHEN isodow(CAST(ts AS DATE)) >= 6 THEN 'weekends' ELSE 'workdays' END AS week_part,
       count(DISTINCT order_id) AS n_orders, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(price) AS DOUBLE) / CAST(count(DISTINCT order_id) AS DOUBLE) AS order_size
FROM i GROUP BY 1, 2
