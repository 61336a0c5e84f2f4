-- Mean daily orders and mean daily order size, workdays against weekends.
WITH d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.price, d.ts FROM order_items i JOIN d USING (order_id)),
days AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT order_id) AS n,
                CAST(sum(price) AS DOUBLE) / CAST(count(DISTINCT order_id) AS DOUBLE) AS size FROM i GROUP BY 1)
SELECT CASE WHEN isodow(day) >= 6 THEN 'weekends' ELSE 'workdays' END AS week_part, count(*) AS n_days,
       avg(n) AS mean_orders, avg(size) AS mean_order_size
FROM days GROUP BY 1
