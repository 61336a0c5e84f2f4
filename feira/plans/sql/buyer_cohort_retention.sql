-- People of each first-purchase month who placed a delivered order in that month and in later ones.
WITH o AS (
    SELECT DISTINCT b.customer_unique_id AS person, date_trunc('month', s.order_purchase_timestamp) AS month
    FROM shop_orders s JOIN order_items USING (order_id) JOIN buyers b USING (customer_id)
    WHERE s.order_status = 'delivered'
), c AS (SELECT person, min(month) AS cohort FROM o GROUP BY person),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort, o.month) AS INTEGER) AS months_since,
       any_value(s.n) AS cohort_size, count(*) AS n_active, 100.0 * count(*) / any_value(s.n) AS active_pct
FROM o JOIN c USING (person) JOIN s ON s.cohort = c.cohort
GROUP BY c.cohort, o.month
