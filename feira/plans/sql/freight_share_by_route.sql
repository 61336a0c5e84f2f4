-- Freight as a percent of item price per (seller state, buyer state) route and product weight band
-- (0-500 g, 500-2000 g, 2000-10000 g, 10000+ g), over delivered items with a known product weight.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT s.seller_state, b.customer_state, i.price, i.freight_value,
             CASE WHEN p.product_weight_g < 500 THEN 1 WHEN p.product_weight_g < 2000 THEN 2
                  WHEN p.product_weight_g < 10000 THEN 3 ELSE 4 END AS band
      FROM i JOIN o USING (order_id) JOIN products p ON p.product_id = i.product_id
      JOIN sellers s ON s.seller_id = i.seller_id JOIN buyers b ON b.customer_id = o.customer_id
      WHERE p.product_weight_g IS NOT NULL),
g AS (SELECT seller_state, customer_state, band, count(*) AS n_items, CAST(sum(price) AS DECIMAL(22, 2)) AS revenue,
             CAST(sum(freight_value) AS DECIMAL(22, 2)) AS freight
      FROM r GROUP BY 1, 2, 3)
SELECT seller_state, customer_state, CAST(band AS INTEGER) AS band,
       CASE band WHEN 1 THEN '0-500 g' WHEN 2 THEN '500-2000 g' WHEN 3 THEN '2000-10000 g' ELSE '10000+ g' END
           AS weight_band,
       n_items, revenue, freight,
       round_even(100.0 * (CAST(freight AS DOUBLE) / CAST(revenue AS DOUBLE)), 2) AS freight_pct
FROM g
