-- Calendar and Monday-to-Friday days from purchase to delivery and from delivery to the estimate.
WITH o AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS p,
                  CAST(order_delivered_customer_date AS DATE) AS d, CAST(order_estimated_delivery_date AS DATE) AS e
           FROM shop_orders WHERE order_status = 'delivered')
SELECT order_id, CAST(d - p AS INTEGER) AS days_to_deliver,
       CAST(CASE WHEN d IS NULL THEN NULL WHEN d >= p THEN (SELECT count(*) FROM range(p, d, INTERVAL 1 DAY) r(x) WHERE isodow(x) <= 5)
                 ELSE -(SELECT count(*) FROM range(d + 1, p + 1, INTERVAL 1 DAY) r(x) WHERE isodow(x) <= 5) END AS INTEGER)
           AS working_days_to_deliver,
       CAST(CASE WHEN d IS NULL THEN NULL WHEN e >= d THEN (SELECT count(*) FROM range(d, e, INTERVAL 1 DAY) r(x) WHERE isodow(x) <= 5)
                 ELSE -(SELECT count(*) FROM range(e + 1, d + 1, INTERVAL 1 DAY) r(x) WHERE isodow(x) <= 5) END AS INTEGER)
           AS working_days_vs_estimate
FROM o
