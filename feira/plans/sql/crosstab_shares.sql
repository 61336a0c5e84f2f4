-- Review scores within each order status as row percentages.
WITH o AS (SELECT DISTINCT order_id, order_status FROM shop_orders WHERE order_status IS NOT NULL),
c AS (SELECT o.order_status, r.review_score, count(*) AS n_reviews FROM order_reviews r JOIN o USING (order_id) GROUP BY 1, 2)
SELECT order_status, review_score, n_reviews,
       100.0 * (CAST(n_reviews AS DOUBLE) / CAST(sum(n_reviews) OVER (PARTITION BY order_status) AS DOUBLE)) AS pct_of_status
FROM c
