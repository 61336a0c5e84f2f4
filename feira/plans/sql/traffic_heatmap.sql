-- Mean daily orders and order size per weekday and day period, truncated to integers.
WITH d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.price, d.ts FROM order_items i JOIN d USING (order_id)),
slots AS (
    SELECT CAST(ts AS DATE) AS day,
           CASE WHEN hour(ts) BETWEEN 5 AND 11 THEN 'Morning' WHEN hour(ts) BETWEEN 12 AND 16 THEN 'Afternoon'
                WHEN hour(ts) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS period,
           count(DISTINCT order_id) AS n, CAST(sum(price) AS DOUBLE) / CAST(count(DISTINCT order_id) AS DOUBLE) AS size
    FROM i GROUP BY 1, 2
)
SELECT dayname(day) AS purchase_day, CAST(isodow(day) AS INTEGER) AS weekday_order, period AS purchase_time,
       CAST(list_position(['Morning', 'Afternoon', 'Evening', 'Night'], period) AS INTEGER) AS period_order,
       CAST(trunc(avg(n)) AS BIGINT) AS mean_orders, CAST(trunc(avg(size)) AS BIGINT) AS mean_order_size
FROM slots GROUP BY 1, 2, 3, 4
