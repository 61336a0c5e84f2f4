-- Delivered items and revenue per category and price band (0-50, 50-100, 100-200, 200-500, 500+),
-- with each band's percent of the category's revenue.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items),
f AS (SELECT i.price, p.product_category_name
      FROM i JOIN o USING (order_id) JOIN products p ON p.product_id = i.product_id
      WHERE p.product_category_name IS NOT NULL AND i.price IS NOT NULL),
b AS (SELECT product_category_name, price,
             CASE WHEN price < 50 THEN 1 WHEN price < 100 THEN 2 WHEN price < 200 THEN 3 WHEN price < 500 THEN 4
                  ELSE 5 END AS band
      FROM f),
g AS (SELECT product_category_name, band, count(*) AS n_items, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue
      FROM b GROUP BY 1, 2)
SELECT product_category_name, CAST(band AS INTEGER) AS band,
       CASE band WHEN 1 THEN '0-50' WHEN 2 THEN '50-100' WHEN 3 THEN '100-200' WHEN 4 THEN '200-500' ELSE '500+' END
           AS price_band,
       n_items, revenue,
       round_even(100.0 * (CAST(revenue AS DOUBLE)
                           / CAST(sum(revenue) OVER (PARTITION BY product_category_name) AS DOUBLE)), 2) AS revenue_pct
FROM g
