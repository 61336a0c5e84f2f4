-- The November 2017 day with the largest delivered revenue (earliest date on a tie).
WITH d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders
           WHERE order_status = 'delivered' AND strftime(order_purchase_timestamp, '%b-%y') = 'Nov-17'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.price, d.ts FROM order_items i JOIN d USING (order_id)),
days AS (SELECT CAST(ts AS DATE) AS purchase_date, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
                count(DISTINCT order_id) AS n_orders FROM i GROUP BY 1)
SELECT purchase_date, revenue, n_orders FROM days ORDER BY revenue DESC, purchase_date LIMIT 1
