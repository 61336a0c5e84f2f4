WITH owed AS (
    SELECT order_id, sum(price + freight_value) AS item_total FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
), paid AS (
    SELECT order_id, sum(payment_value) AS paid_total FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id
), states AS (SELECT DISTINCT order_id, order_status FROM shop_orders)
SELECT order_id, order_status, item_total::DECIMAL(22, 2) AS item_total, paid_total::DECIMAL(22, 2) AS paid_total,
       (coalesce(paid_total, 0) - coalesce(item_total, 0))::DECIMAL(22, 2) AS difference
FROM owed FULL JOIN paid USING (order_id) LEFT JOIN states USING (order_id)
WHERE coalesce(paid_total, 0) <> coalesce(item_total, 0)
