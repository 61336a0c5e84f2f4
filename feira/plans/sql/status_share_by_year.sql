-- Orders per purchase year and status, zero-filled over all statuses, with the year's percent.
WITH o AS (
    SELECT DISTINCT order_id, year(order_purchase_timestamp) AS y, coalesce(order_status, 'created') AS s
    FROM shop_orders
), c AS (SELECT y, s, count(*) AS n FROM o GROUP BY y, s),
grid AS (SELECT y, s FROM (SELECT DISTINCT y FROM o) CROSS JOIN (SELECT DISTINCT s FROM o))
SELECT CAST(g.y AS INTEGER) AS purchase_year, g.s AS order_status, coalesce(c.n, 0) AS n_orders,
       round_even(100.0 * (CAST(coalesce(c.n, 0) AS DOUBLE) / CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.y) AS DOUBLE)), 2) AS pct
FROM grid g LEFT JOIN c ON c.y = g.y AND c.s = g.s
