-- Worst order review score and distinct buyers per English category, top 20 by buyers.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items),
f AS (SELECT i.order_id, t.product_category_name_english AS cat, b.customer_unique_id
      FROM i JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
      LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
      LEFT JOIN buyers b ON b.customer_id = o.customer_id
      WHERE t.product_category_name_english IS NOT NULL),
s AS (SELECT order_id, avg(CAST(review_score AS DOUBLE)) AS score FROM order_reviews GROUP BY 1),
c AS (SELECT cat, min(score) AS min_score, count(DISTINCT customer_unique_id) AS n_customers
      FROM f LEFT JOIN s USING (order_id) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n_customers DESC, cat) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, cat AS product_category_name_english, min_score, n_customers FROM r WHERE rk <= 20
