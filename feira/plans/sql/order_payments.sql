-- Per order: mean paid per payment type (0 when absent), largest sequence number and total paid.
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT order_id,
       coalesce(avg(CAST(payment_value AS DOUBLE)) FILTER (WHERE payment_type = 'credit_card'), 0.0) AS credit_card,
       coalesce(avg(CAST(payment_value AS DOUBLE)) FILTER (WHERE payment_type = 'boleto'), 0.0) AS boleto,
       coalesce(avg(CAST(payment_value AS DOUBLE)) FILTER (WHERE payment_type = 'voucher'), 0.0) AS voucher,
       coalesce(avg(CAST(payment_value AS DOUBLE)) FILTER (WHERE payment_type = 'debit_card'), 0.0) AS debit_card,
       coalesce(avg(CAST(payment_value AS DOUBLE)) FILTER (WHERE payment_type = 'not_defined'), 0.0) AS not_defined,
       max(payment_sequential) AS max_sequential, CAST(sum(payment_value) AS DECIMAL(22, 2)) AS total_value
FROM p GROUP BY order_id
