-- Per seller: categories sold, delivered revenue, and the category with most revenue and its percent.
WITH i AS (SELECT DISTINCT * FROM order_items
           WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')),
c AS (SELECT seller_id, product_category_name AS category, sum(price) AS r
      FROM i JOIN products USING (product_id) WHERE product_category_name IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY r DESC, category) AS place,
             count(*) OVER (PARTITION BY seller_id) AS n, sum(r) OVER (PARTITION BY seller_id) AS total FROM c)
SELECT seller_id, n AS n_categories, total AS revenue, category AS top_category, r AS top_revenue,
       100 * CAST(r AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS top_pct
FROM k WHERE place = 1
