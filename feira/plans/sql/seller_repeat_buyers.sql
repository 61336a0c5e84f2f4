-- Per seller: distinct buyers (people) of delivered orders, those with two or more orders from the seller,
-- and their percent.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items),
t AS (SELECT DISTINCT i.seller_id, b.customer_unique_id, i.order_id
      FROM i JOIN o USING (order_id) JOIN buyers b ON b.customer_id = o.customer_id),
p AS (SELECT seller_id, customer_unique_id, count(*) AS n_orders FROM t GROUP BY 1, 2)
SELECT seller_id, count(*) AS n_buyers, count_if(n_orders >= 2) AS n_repeat_buyers,
       round_even(100.0 * (CAST(count_if(n_orders >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE)), 2) AS repeat_pct
FROM p GROUP BY 1
