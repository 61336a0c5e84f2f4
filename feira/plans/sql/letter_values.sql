-- Letter-value quantiles (depths 1-5) of payment values per payment type.
WITH p AS (SELECT DISTINCT order_id, payment_sequential, payment_type, CAST(payment_value AS DOUBLE) AS v FROM payments),
q AS (SELECT payment_type,
             quantile_cont(v, [0.5, 0.25, 0.125, 0.0625, 0.03125]) AS lo,
             quantile_cont(v, [0.5, 0.75, 0.875, 0.9375, 0.96875]) AS hi
      FROM p GROUP BY 1)
SELECT payment_type, CAST(d AS INTEGER) AS depth, pow(2.0, -d) AS p, lo[d] AS lower, hi[d] AS upper
FROM q, range(1, 6) r(d)
