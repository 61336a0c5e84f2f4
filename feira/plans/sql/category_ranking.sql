-- Top 20 categories by delivered revenue, with orders, order size and English name.
WITH d AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.* FROM order_items i JOIN d USING (order_id)),
c AS (SELECT p.product_category_name AS cat, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
             count(DISTINCT order_id) AS n_orders
      FROM i JOIN products p USING (product_id) WHERE p.product_category_name IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, cat) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, cat AS product_category_name,
       coalesce(t.product_category_name_english, cat) AS category_english, revenue, n_orders,
       CAST(revenue AS DOUBLE) / CAST(n_orders AS DOUBLE) AS order_size
FROM r LEFT JOIN category_translation t ON t.product_category_name = r.cat
WHERE rk <= 20
