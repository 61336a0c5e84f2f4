-- Each person's delivered orders numbered by purchase time, then order id, with item totals.
WITH d AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.price FROM order_items i JOIN d USING (order_id)),
t AS (SELECT d.order_id, d.customer_id, d.order_purchase_timestamp, CAST(sum(i.price) AS DECIMAL(22, 2)) AS order_total
      FROM i JOIN d USING (order_id) GROUP BY 1, 2, 3)
SELECT b.customer_unique_id, t.order_id, t.order_purchase_timestamp,
       CAST(year(t.order_purchase_timestamp) AS INTEGER) AS purchase_year, t.order_total,
       CAST(row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY t.order_purchase_timestamp, t.order_id) AS INTEGER) AS seq
FROM t JOIN buyers b USING (customer_id)
