-- Delivered orders and revenue per year from 2017 for three named buyer cities.
WITH d AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM shop_orders
           WHERE order_status = 'delivered' AND year(order_purchase_timestamp) >= 2017),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.price, d.customer_id, d.ts FROM order_items i JOIN d USING (order_id)),
b AS (SELECT customer_id, lower(regexp_replace(customer_city, '^\s+|\s+$', '', 'g')) AS city FROM buyers)
SELECT CAST(year(ts) AS INTEGER) AS purchase_year, city, count(DISTINCT order_id) AS n_orders,
       CAST(sum(price) AS DECIMAL(22, 2)) AS revenue
FROM i JOIN b USING (customer_id)
WHERE city IN ('porto claro', 'santa ilara', 'vale dourado')
GROUP BY 1, 2
