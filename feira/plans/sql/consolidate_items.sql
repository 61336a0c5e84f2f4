-- Order lines: repeated units of one order collapsed into a quantity, price and freight scaled by it,
-- the order's total, and a dense order key numbering order ids in ascending order.
WITH i AS (SELECT DISTINCT * FROM order_items),
l AS (SELECT order_id, product_id, seller_id, price, freight_value, shipping_limit_date,
             count(DISTINCT order_item_id) AS quantity
      FROM i GROUP BY order_id, product_id, seller_id, price, freight_value, shipping_limit_date),
p AS (SELECT *, CAST(price * quantity AS DECIMAL(22, 2)) AS line_price,
             CAST(freight_value * quantity AS DECIMAL(22, 2)) AS line_freight FROM l),
k AS (SELECT order_id, row_number() OVER (ORDER BY order_id NULLS FIRST) AS order_key
      FROM (SELECT DISTINCT order_id FROM i))
SELECT p.order_id, CAST(k.order_key AS BIGINT) AS order_key, product_id, seller_id, shipping_limit_date, price,
       freight_value, quantity, line_price, line_freight,
       CAST(sum(line_price + line_freight) OVER (PARTITION BY p.order_id) AS DECIMAL(22, 2)) AS order_total
FROM p JOIN k ON k.order_id = p.order_id
