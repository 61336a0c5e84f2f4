-- Box statistics of delivery days for the five categories with most (order, days, category) triples.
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
           CAST(CAST(order_estimated_delivery_date AS DATE) - CAST(order_delivered_customer_date AS DATE) AS INTEGER) AS e,
           CAST(CAST(shipping_limit_date AS DATE) - CAST(order_delivered_carrier_date AS DATE) AS INTEGER) AS c
    FROM f
), s AS (SELECT order_id, avg(CAST(review_score AS DOUBLE)) AS review_score FROM order_reviews GROUP BY order_id),
scored AS (SELECT g.*, s.review_score FROM g LEFT JOIN s USING (order_id)),
facts AS (
    SELECT * EXCLUDE (__n) FROM (SELECT *, count(*) AS __n FROM scored GROUP BY ALL)
    WHERE __n = 1 AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
t AS (SELECT order_id, delivered_days, product_category_name FROM (
        SELECT order_id, delivered_days, product_category_name, count(*) AS k FROM facts
        WHERE product_category_name IS NOT NULL GROUP BY 1, 2, 3) WHERE k = 1),
chosen AS (SELECT product_category_name FROM t GROUP BY 1 ORDER BY count(*) DESC, product_category_name LIMIT 5),
v AS (SELECT product_category_name, CAST(delivered_days AS DOUBLE) AS v FROM t JOIN chosen USING (product_category_name)),
q AS (SELECT product_category_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.product_category_name, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (product_category_name) GROUP BY q.product_category_name, n, q1, median, q3
