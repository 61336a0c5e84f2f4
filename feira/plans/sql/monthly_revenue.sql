-- Delivered orders and item revenue per purchase year and month.
WITH delivered AS (
    SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders WHERE order_status = 'delivered'
),
items AS (
    SELECT DISTINCT i.order_id, i.order_item_id, i.price, d.order_purchase_timestamp
    FROM order_items i JOIN delivered d USING (order_id)
)
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       strftime(order_purchase_timestamp, '%b-%y') AS purchase_mmyyyy,
       count(DISTINCT order_id) AS n_orders,
       CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(price) AS DOUBLE) / 1000.0 AS revenue_k
FROM items
GROUP BY 1, 2, 3
