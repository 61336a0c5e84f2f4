-- Delivered items with day gaps, lateness labels and mean order score; repeated rows removed entirely.
WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date,
           order_delivered_customer_date, order_delivered_carrier_date
    FROM shop_orders WHERE order_status = 'delivered'
), i AS (SELECT DISTINCT * FROM order_items),
f AS (
    SELECT i.order_id, i.product_id, i.seller_id, p.product_category_name, b.customer_state,
           o.order_purchase_timestamp, o.order_delivered_carrier_date, o.order_delivered_customer_date,
           o.order_estimated_delivery_date, i.shipping_limit_date, i.price, i.freight_value
    FROM i JOIN o USING (order_id) LEFT JOIN products p USING (product_id) LEFT JOIN buyers b ON b.customer_id = o.customer_id
), g AS (
    SELECT *, CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS delivered_days,
           CAST(CAST(order_estimated_delivery_date AS DATE) - CAST(order_delivered_customer_date AS DATE) AS INTEGER) AS days_est_vs_deliver,
           CAST(CAST(shipping_limit_date AS DATE) - CAST(order_delivered_carrier_date AS DATE) AS INTEGER) AS days_limit_vs_deliver_carrier
    FROM f
), l AS (
    SELECT *, CASE WHEN days_limit_vs_deliver_carrier < 0 THEN 'late deliver to carrier' ELSE 'in time deliver to carrier' END AS seller_to_carrier,
           CASE WHEN days_est_vs_deliver < 0 THEN 'late deliver' ELSE 'on time deliver' END AS est_to_deliver,
           CASE WHEN days_est_vs_deliver < -10 THEN 'late over 10 days' WHEN days_est_vs_deliver <= -5 THEN 'late from 5 days to 10 days'
                WHEN days_est_vs_deliver < 0 THEN 'late under 5 days' ELSE 'on time deliver' END AS est_to_deliver_detail
    FROM g
), s AS (SELECT order_id, avg(CAST(review_score AS DOUBLE)) AS review_score FROM order_reviews GROUP BY order_id),
scored AS (SELECT l.*, s.review_score FROM l LEFT JOIN s USING (order_id)),
facts AS (
    SELECT * EXCLUDE (__n) FROM (
        SELECT *, count(*) AS __n FROM scored GROUP BY ALL
    ) WHERE __n = 1 AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)
SELECT * FROM facts
