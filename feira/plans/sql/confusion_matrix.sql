-- Label against prediction of the punctuality scorer, with shares of each label's rows.
WITH o AS (SELECT DISTINCT order_id, CAST(order_estimated_delivery_date AS DATE) - CAST(order_delivered_customer_date AS DATE) AS ahead
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL),
p AS (SELECT CAST(r.review_score >= 4 AS INTEGER) AS label,
             CAST(round_even(least(greatest((ahead + 30) / 60.0, 0.0), 1.0), 2) >= 0.5 AS INTEGER) AS prediction
      FROM order_reviews r JOIN o USING (order_id)),
cells AS (SELECT y AS label, x AS prediction FROM (VALUES (0), (1)) a(y), (VALUES (0), (1)) b(x)),
c AS (SELECT cells.label, cells.prediction, count(p.label) AS n_rows
      FROM cells LEFT JOIN p ON p.label = cells.label AND p.prediction = cells.prediction GROUP BY 1, 2)
SELECT label, prediction, n_rows,
       CASE WHEN sum(n_rows) OVER (PARTITION BY label) > 0
            THEN 100.0 * n_rows / sum(n_rows) OVER (PARTITION BY label) END AS pct_of_label
FROM c
