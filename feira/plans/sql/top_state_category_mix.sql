-- Revenue and items of each state's top five categories, for the three states with the largest top-five subtotal.
WITH d AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.price, d.customer_id FROM order_items i JOIN d USING (order_id)),
c AS (SELECT b.customer_state AS st, p.product_category_name AS cat, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
             count(*) AS n_items
      FROM i JOIN products p USING (product_id) JOIN buyers b USING (customer_id)
      WHERE p.product_category_name IS NOT NULL GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY st ORDER BY revenue DESC, cat) AS crk FROM c) WHERE crk <= 5),
sub AS (SELECT st, CAST(sum(revenue) AS DECIMAL(22, 2)) AS subtotal FROM top GROUP BY st),
best AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY subtotal DESC, st) AS srk FROM sub) WHERE srk <= 3)
SELECT top.st AS customer_state, CAST(srk AS INTEGER) AS state_rank, CAST(crk AS INTEGER) AS category_rank,
       cat AS product_category_name, revenue, n_items, subtotal
FROM top JOIN best USING (st)
