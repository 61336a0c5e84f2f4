-- Metrics of the punctuality scorer over reviews of orders with a delivery date.
WITH o AS (SELECT DISTINCT order_id, CAST(order_estimated_delivery_date AS DATE) - CAST(order_delivered_customer_date AS DATE) AS ahead
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL),
s AS (SELECT CAST(r.review_score >= 4 AS INTEGER) AS label,
             round_even(least(greatest((ahead + 30) / 60.0, 0.0), 1.0), 2) AS score
      FROM order_reviews r JOIN o USING (order_id)),
p AS (SELECT *, CAST(score >= 0.5 AS INTEGER) AS prediction FROM s),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM p),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM p GROUP BY 1),
cum AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cneg FROM g),
a AS (SELECT sum(pos * (cneg - neg + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) AS auc FROM cum)
SELECT n AS n_rows,
       round_even(CAST(tp + tn AS DOUBLE) / CAST(tp + fp + fn + tn AS DOUBLE), 4) AS accuracy,
       round_even(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 4) AS precision,
       round_even(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 4) AS recall,
       round_even(2.0 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 4) AS f1,
       round_even(auc, 4) AS auc
FROM c, a
