-- Delivered orders, mean and population spread of (estimated date - delivery date) in days, and the percent
-- delivered late, per buyer state and purchase month.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
                  order_estimated_delivery_date
           FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
r AS (SELECT DISTINCT o.order_id, b.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
             date_diff('day', CAST(o.order_delivered_customer_date AS DATE), CAST(o.order_estimated_delivery_date AS DATE))
                 AS margin
      FROM o JOIN buyers b ON b.customer_id = o.customer_id)
SELECT customer_state, purchase_month, count(*) AS n_orders, avg(CAST(margin AS DOUBLE)) AS mean_margin_days,
       stddev_pop(CAST(margin AS DOUBLE)) AS std_margin_days,
       round_even(100.0 * (CAST(count_if(margin < 0) AS DOUBLE) / CAST(count(*) AS DOUBLE)), 2) AS late_pct
FROM r GROUP BY 1, 2
