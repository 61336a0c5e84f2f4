-- False- and true-positive rates of the punctuality scorer at every distinct score.
WITH o AS (SELECT DISTINCT order_id, CAST(order_estimated_delivery_date AS DATE) - CAST(order_delivered_customer_date AS DATE) AS ahead
           FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL),
p AS (SELECT CAST(r.review_score >= 4 AS INTEGER) AS label,
             round_even(least(greatest((ahead + 30) / 60.0, 0.0), 1.0), 2) AS score
      FROM order_reviews r JOIN o USING (order_id)),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM p GROUP BY 1),
c AS (SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpos,
             sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cneg,
             sum(pos) OVER () AS tp, sum(neg) OVER () AS tn FROM g)
SELECT CAST(score AS DOUBLE) AS threshold, pos + neg AS n_at_threshold,
       CASE WHEN tp > 0 AND tn > 0 THEN CAST(cneg AS DOUBLE) / CAST(tn AS DOUBLE) END AS fpr,
       CASE WHEN tp > 0 AND tn > 0 THEN CAST(cpos AS DOUBLE) / CAST(tp AS DOUBLE) END AS tpr
FROM c
