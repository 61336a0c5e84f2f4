-- Payment rows and percent per type, display names, and rows per order overall.
WITH p AS (SELECT DISTINCT * FROM payments), c AS (SELECT payment_type, count(*) AS n_rows FROM p GROUP BY 1)
SELECT payment_type,
       CASE payment_type WHEN 'credit_card' THEN 'Credit Card' WHEN 'boleto' THEN 'Ticket' WHEN 'voucher' THEN 'Voucher'
            WHEN 'debit_card' THEN 'Debit Card' WHEN 'not_defined' THEN 'Not Defined' END AS display_name,
       n_rows, round_even(100.0 * (CAST(n_rows AS DOUBLE) / CAST(sum(n_rows) OVER () AS DOUBLE)), 2) AS pct,
       CAST((SELECT count(*) FROM p) AS DOUBLE) / CAST((SELECT count(DISTINCT order_id) FROM p) AS DOUBLE) AS rows_per_order
FROM c
