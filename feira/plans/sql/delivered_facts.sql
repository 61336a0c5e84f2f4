-- Delivered-order item facts with order, calendar, product, category and buyer attributes.
WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date,
           order_delivered_customer_date, order_delivered_carrier_date
    FROM shop_orders WHERE order_status = 'delivered'
), i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       o.customer_id, o.order_purchase_timestamp, o.order_estimated_delivery_date, o.order_delivered_customer_date,
       o.order_delivered_carrier_date,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month,
       strftime(o.order_purchase_timestamp, '%b-%y') AS purchase_mmyyyy,
       dayname(o.order_purchase_timestamp) AS purchase_day,
       CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       CASE WHEN hour(o.order_purchase_timestamp) BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour(o.order_purchase_timestamp) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(o.order_purchase_timestamp) BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night' END AS purchase_time,
       CASE WHEN isodow(o.order_purchase_timestamp) >= 6 THEN 'weekends' ELSE 'workdays' END AS week_part,
       p.product_category_name, t.product_category_name_english,
       b.customer_unique_id, b.customer_city, b.customer_state
FROM i JOIN o USING (order_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN buyers b ON b.customer_id = o.customer_id
