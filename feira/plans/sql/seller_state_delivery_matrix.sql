-- Delivered orders, late orders and mean delivery days per (seller state, buyer state) route.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
                  order_estimated_delivery_date
           FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items),
r AS (SELECT DISTINCT o.order_id, s.seller_state, b.customer_state,
             CASE WHEN CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)
                  THEN 1 ELSE 0 END AS late,
             date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))
                 AS days
      FROM i JOIN o USING (order_id) JOIN sellers s ON s.seller_id = i.seller_id
      JOIN buyers b ON b.customer_id = o.customer_id)
SELECT seller_state, customer_state, count(*) AS n_orders, CAST(sum(late) AS BIGINT) AS n_late,
       round_even(100.0 * (CAST(sum(late) AS DOUBLE) / CAST(count(*) AS DOUBLE)), 2) AS late_pct,
       avg(CAST(days AS DOUBLE)) AS mean_delivered_days
FROM r GROUP BY 1, 2
