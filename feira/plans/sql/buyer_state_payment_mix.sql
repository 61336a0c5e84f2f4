-- Payment rows, percent of the state's payments, mean installments and total value per (buyer state, payment type).
WITH s AS (SELECT DISTINCT o.order_id, b.customer_state
           FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o JOIN buyers b ON b.customer_id = o.customer_id),
p AS (SELECT DISTINCT * FROM payments),
g AS (SELECT s.customer_state, p.payment_type, count(*) AS n_payments,
             avg(CAST(p.payment_installments AS DOUBLE)) AS mean_installments,
             CAST(sum(p.payment_value) AS DECIMAL(22, 2)) AS total_value
      FROM p JOIN s ON s.order_id = p.order_id GROUP BY 1, 2)
SELECT customer_state, payment_type, n_payments,
       round_even(100.0 * (CAST(n_payments AS DOUBLE)
                           / CAST(sum(n_payments) OVER (PARTITION BY customer_state) AS DOUBLE)), 2) AS payment_pct,
       mean_installments, total_value
FROM g
