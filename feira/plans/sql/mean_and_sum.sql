-- Mean and total delivered item price per category, ranked by mean.
WITH d AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.* FROM order_items i JOIN d USING (order_id)),
c AS (SELECT p.product_category_name, count(*) AS n_items, avg(CAST(price AS DOUBLE)) AS mean_price,
             CAST(sum(price) AS DECIMAL(22, 2)) AS sum_price
      FROM i JOIN products p USING (product_id) WHERE p.product_category_name IS NOT NULL GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY mean_price DESC, product_category_name) AS INTEGER) AS rank_by_mean FROM c
