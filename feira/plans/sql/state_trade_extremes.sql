-- Highest and lowest states by revenue bought, revenue sold and number of sellers.
WITH i AS (
    SELECT DISTINCT i.order_id, i.order_item_id, i.price, i.seller_id, s.customer_id
    FROM order_items i JOIN shop_orders s USING (order_id) WHERE s.order_status = 'delivered'
), states AS (SELECT customer_state AS state FROM buyers UNION SELECT seller_state FROM sellers),
v AS (
    SELECT 'bought' AS metric, state, coalesce((SELECT sum(price) FROM i JOIN buyers USING (customer_id)
        WHERE customer_state = state), 0)::DOUBLE AS value FROM states
    UNION ALL
    SELECT 'sold', state, coalesce((SELECT sum(price) FROM i JOIN sellers USING (seller_id)
        WHERE seller_state = state), 0)::DOUBLE FROM states
    UNION ALL
    SELECT 'sellers', state, (SELECT count(*) FROM sellers WHERE seller_state = state)::DOUBLE FROM states
), means AS (SELECT metric, avg(value) AS metric_mean FROM v GROUP BY metric),
r AS (
    SELECT 'top' AS side, *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, state) AS rank FROM v
    UNION ALL
    SELECT 'bottom', *, row_number() OVER (PARTITION BY metric ORDER BY value, state) FROM v WHERE value > 0
)
SELECT metric, side, CAST(rank AS INTEGER) AS rank, state, value, metric_mean
FROM r JOIN means USING (metric) WHERE rank <= 5
