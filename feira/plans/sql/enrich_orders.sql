-- Enriched orders: one row per order id with purchase calendar columns.
SELECT DISTINCT order_id, customer_id, coalesce(order_status, 'created') AS order_status,
       order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date,
       order_delivered_carrier_date,
       CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       strftime(order_purchase_timestamp, '%b-%y') AS purchase_mmyyyy,
       dayname(order_purchase_timestamp) AS purchase_day,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       CASE WHEN hour(order_purchase_timestamp) BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour(order_purchase_timestamp) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(order_purchase_timestamp) BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night' END AS purchase_time
FROM shop_orders
