-- Count and share of each label per right-closed 0.1-wide score bin of the punctuality scorer.
WITH o AS (SELECT DISTINCT order_id, CAST(order_estimated_delivery_date AS DATE) - CAST(order_delivered_customer_date AS DATE) AS ahead
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL),
p AS (SELECT CAST(r.review_score >= 4 AS INTEGER) AS label,
             CAST(round_even(least(greatest((ahead + 30) / 60.0, 0.0), 1.0), 2) AS DECIMAL(20, 10)) AS score
      FROM order_reviews r JOIN o USING (order_id)),
b AS (SELECT CAST(ceil(score / CAST(0.1 AS DECIMAL(20, 10))) AS INTEGER) AS bin, label FROM p),
c AS (SELECT bin, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM b WHERE bin >= 1 GROUP BY 1)
SELECT bin, CAST((bin - 1) * CAST(0.1 AS DECIMAL(20, 10)) AS DOUBLE) AS bin_low, CAST(bin * CAST(0.1 AS DECIMAL(20, 10)) AS DOUBLE) AS bin_high,
       0 AS label, n0 AS n_rows, 100.0 * n0 / (n0 + n1) AS pct_in_bin FROM c
UNION ALL
SELECT bin, CAST((bin - 1) * CAST(0.1 AS DECIMAL(20, 10)) AS DOUBLE), CAST(bin * CAST(0.1 AS DECIMAL(20, 10)) AS DOUBLE),
       1, n1, 100.0 * n1 / (n0 + n1) FROM c
