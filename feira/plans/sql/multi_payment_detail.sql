-- All payment rows of orders paid in more than one payment.
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM p
WHERE order_id IN (SELECT order_id FROM p GROUP BY 1 HAVING max(payment_sequential) > 1)
