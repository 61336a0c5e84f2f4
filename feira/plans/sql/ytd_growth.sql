-- Revenue and orders of January-August in 2017 and 2018 and the percent growth.
WITH d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM shop_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT i.order_id, i.order_item_id, i.price, d.ts FROM order_items i JOIN d USING (order_id)
      WHERE month(d.ts) <= 8 AND year(d.ts) IN (2017, 2018)),
a AS (
    SELECT coalesce(CAST(sum(price) FILTER (WHERE year(ts) = 2017) AS DECIMAL(22, 2)), 0) AS revenue_old,
           coalesce(CAST(sum(price) FILTER (WHERE year(ts) = 2018) AS DECIMAL(22, 2)), 0) AS revenue_new,
           count(DISTINCT order_id) FILTER (WHERE year(ts) = 2017) AS orders_old,
           count(DISTINCT order_id) FILTER (WHERE year(ts) = 2018) AS orders_new
    FROM i
)
SELECT 2017 AS year_old, 2018 AS year_new, 8 AS through_month, CAST(revenue_old AS DECIMAL(22, 2)) AS revenue_old,
       CAST(revenue_new AS DECIMAL(22, 2)) AS revenue_new, orders_old, orders_new,
       CASE WHEN revenue_old = 0 THEN NULL
            ELSE round_even((CAST(revenue_new AS DOUBLE) / CAST(revenue_old AS DOUBLE) - 1.0) * 100.0, 2) END AS growth_pct
FROM a
