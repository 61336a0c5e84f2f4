-- Descriptive and box statistics of payment values, with per-order means.
WITH p AS (SELECT DISTINCT order_id, payment_sequential, payment_type, CAST(payment_value AS DOUBLE) AS v FROM payments),
q AS (SELECT count(v) AS n_rows, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS std_pop,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM p),
w AS (SELECT min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
             count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers FROM p, q),
o AS (SELECT avg(CAST(t AS DOUBLE)) AS mean_order_total, avg(m) AS mean_max_sequential
      FROM (SELECT order_id, sum(v) AS t, max(payment_sequential) AS m FROM p GROUP BY 1))
SELECT n_rows, mean, median, std_pop, q1, q3, whisker_low, whisker_high, n_outliers, mean_order_total, mean_max_sequential
FROM q, w, o
