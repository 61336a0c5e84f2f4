-- Category shares of the delivered items per buyer state and overall, without the five rarest categories.
WITH i AS (
    SELECT DISTINCT i.order_id, i.order_item_id, b.customer_state, p.product_category_name
    FROM order_items i JOIN shop_orders s USING (order_id) JOIN buyers b USING (customer_id)
    JOIN products p USING (product_id)
    WHERE s.order_status = 'delivered' AND p.product_category_name IS NOT NULL
), kept AS (
    SELECT product_category_name, count(*) AS n FROM i GROUP BY 1
    ORDER BY n, product_category_name DESC OFFSET 5
), total AS (SELECT sum(n) AS n FROM kept)
SELECT customer_state, product_category_name, count(*) AS n_items,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS state_pct,
       100.0 * any_value(kept.n) / any_value(total.n) AS overall_pct
FROM i JOIN kept USING (product_category_name), total
GROUP BY customer_state, product_category_name
