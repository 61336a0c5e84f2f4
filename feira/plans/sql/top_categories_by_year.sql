-- Best five categories by delivered revenue in each of the latest two purchase years.
WITH d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.price, d.ts FROM order_items i JOIN d USING (order_id)),
c AS (SELECT year(ts) AS y, p.product_category_name AS cat, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
             count(DISTINCT order_id) AS n_orders
      FROM i JOIN products p USING (product_id) WHERE p.product_category_name IS NOT NULL GROUP BY 1, 2),
years AS (SELECT DISTINCT y FROM c ORDER BY y DESC LIMIT 2),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.y ORDER BY revenue DESC, cat) AS rk FROM c JOIN years USING (y))
SELECT CAST(y AS INTEGER) AS purchase_year, CAST(rk AS INTEGER) AS rank, cat AS product_category_name,
       coalesce(t.product_category_name_english, cat) AS category_english, revenue, n_orders
FROM r LEFT JOIN category_translation t ON t.product_category_name = r.cat
WHERE rk <= 5
