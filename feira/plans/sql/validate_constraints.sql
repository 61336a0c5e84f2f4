-- Rows of the raw tables breaking each not-null, length, primary-key and foreign-key rule.
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'shop_orders' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null' AS rule, 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null' AS rule, 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'not_null' AS rule, 'order_estimated_delivery_date' AS column_name, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS violations FROM shop_orders
UNION ALL SELECT 'shop_orders', 'max_length', 'order_id', count(*) FILTER (WHERE length(order_id) > 32) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'max_length', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 32) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'max_length', 'order_status', count(*) FILTER (WHERE length(order_status) > 15) FROM shop_orders
UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS rule, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS rule, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS rule, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS rule, 'shipping_limit_date' AS column_name, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS rule, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS rule, 'freight_value' AS column_name, count(*) FILTER (WHERE freight_value IS NULL) AS violations FROM order_items
UNION ALL SELECT 'order_items', 'max_length', 'order_id', count(*) FILTER (WHERE length(order_id) > 32) FROM order_items
UNION ALL SELECT 'order_items', 'max_length', 'product_id', count(*) FILTER (WHERE length(product_id) > 32) FROM order_items
UNION ALL SELECT 'order_items', 'max_length', 'seller_id', count(*) FILTER (WHERE length(seller_id) > 32) FROM order_items
UNION ALL SELECT 'buyers' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'not_null' AS rule, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE customer_unique_id IS NULL) AS violations FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'not_null' AS rule, 'customer_zip_code_prefix' AS column_name, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS violations FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'not_null' AS rule, 'customer_city' AS column_name, count(*) FILTER (WHERE customer_city IS NULL) AS violations FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'not_null' AS rule, 'customer_state' AS column_name, count(*) FILTER (WHERE customer_state IS NULL) AS violations FROM buyers
UNION ALL SELECT 'buyers', 'max_length', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 32) FROM buyers
UNION ALL SELECT 'buyers', 'max_length', 'customer_unique_id', count(*) FILTER (WHERE length(customer_unique_id) > 32) FROM buyers
UNION ALL SELECT 'buyers', 'max_length', 'customer_city', count(*) FILTER (WHERE length(customer_city) > 32) FROM buyers
UNION ALL SELECT 'buyers', 'max_length', 'customer_state', count(*) FILTER (WHERE length(customer_state) > 2) FROM buyers
UNION ALL SELECT 'products' AS table_name, 'not_null' AS rule, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM products
UNION ALL SELECT 'products', 'max_length', 'product_id', count(*) FILTER (WHERE length(product_id) > 32) FROM products
UNION ALL SELECT 'products', 'max_length', 'product_category_name', count(*) FILTER (WHERE length(product_category_name) > 50) FROM products
UNION ALL SELECT 'sellers' AS table_name, 'not_null' AS rule, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS violations FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'not_null' AS rule, 'seller_zip_code_prefix' AS column_name, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS violations FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'not_null' AS rule, 'seller_city' AS column_name, count(*) FILTER (WHERE seller_city IS NULL) AS violations FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'not_null' AS rule, 'seller_state' AS column_name, count(*) FILTER (WHERE seller_state IS NULL) AS violations FROM sellers
UNION ALL SELECT 'sellers', 'max_length', 'seller_id', count(*) FILTER (WHERE length(seller_id) > 32) FROM sellers
UNION ALL SELECT 'sellers', 'max_length', 'seller_city', count(*) FILTER (WHERE length(seller_city) > 50) FROM sellers
UNION ALL SELECT 'sellers', 'max_length', 'seller_state', count(*) FILTER (WHERE length(seller_state) > 2) FROM sellers
UNION ALL SELECT 'payments' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'not_null' AS rule, 'payment_sequential' AS column_name, count(*) FILTER (WHERE payment_sequential IS NULL) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'not_null' AS rule, 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'not_null' AS rule, 'payment_installments' AS column_name, count(*) FILTER (WHERE payment_installments IS NULL) AS violations FROM payments
UNION ALL SELECT 'payments' AS table_name, 'not_null' AS rule, 'payment_value' AS column_name, count(*) FILTER (WHERE payment_value IS NULL) AS violations FROM payments
UNION ALL SELECT 'payments', 'max_length', 'order_id', count(*) FILTER (WHERE length(order_id) > 32) FROM payments
UNION ALL SELECT 'payments', 'max_length', 'payment_type', count(*) FILTER (WHERE length(payment_type) > 20) FROM payments
UNION ALL SELECT 'order_reviews' AS table_name, 'not_null' AS rule, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS violations FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'not_null' AS rule, 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL) AS violations FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'not_null' AS rule, 'review_creation_date' AS column_name, count(*) FILTER (WHERE review_creation_date IS NULL) AS violations FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'not_null' AS rule, 'review_answer_timestamp' AS column_name, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS violations FROM order_reviews
UNION ALL SELECT 'order_reviews', 'max_length', 'review_id', count(*) FILTER (WHERE length(review_id) > 32) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'max_length', 'order_id', count(*) FILTER (WHERE length(order_id) > 32) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'max_length', 'review_comment_title', count(*) FILTER (WHERE length(review_comment_title) > 100) FROM order_reviews
UNION ALL SELECT 'geolocation' AS table_name, 'not_null' AS rule, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS violations FROM geolocation
UNION ALL SELECT 'geolocation' AS table_name, 'not_null' AS rule, 'geolocation_lat' AS column_name, count(*) FILTER (WHERE geolocation_lat IS NULL) AS violations FROM geolocation
UNION ALL SELECT 'geolocation' AS table_name, 'not_null' AS rule, 'geolocation_lng' AS column_name, count(*) FILTER (WHERE geolocation_lng IS NULL) AS violations FROM geolocation
UNION ALL SELECT 'geolocation' AS table_name, 'not_null' AS rule, 'geolocation_city' AS column_name, count(*) FILTER (WHERE geolocation_city IS NULL) AS violations FROM geolocation
UNION ALL SELECT 'geolocation' AS table_name, 'not_null' AS rule, 'geolocation_state' AS column_name, count(*) FILTER (WHERE geolocation_state IS NULL) AS violations FROM geolocation
UNION ALL SELECT 'geolocation', 'max_length', 'geolocation_city', count(*) FILTER (WHERE length(geolocation_city) > 40) FROM geolocation
UNION ALL SELECT 'geolocation', 'max_length', 'geolocation_state', count(*) FILTER (WHERE length(geolocation_state) > 2) FROM geolocation
UNION ALL SELECT 'category_translation' AS table_name, 'not_null' AS rule, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL) AS violations FROM category_translation
UNION ALL SELECT 'category_translation' AS table_name, 'not_null' AS rule, 'product_category_name_english' AS column_name, count(*) FILTER (WHERE product_category_name_english IS NULL) AS violations FROM category_translation
UNION ALL SELECT 'category_translation', 'max_length', 'product_category_name', count(*) FILTER (WHERE length(product_category_name) > 50) FROM category_translation
UNION ALL SELECT 'shop_orders', 'primary_key', 'order_id', coalesce(sum(n), 0) FROM (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'buyers', 'primary_key', 'customer_id', coalesce(sum(n), 0) FROM (SELECT customer_id, count(*) AS n FROM buyers GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'products', 'primary_key', 'product_id', coalesce(sum(n), 0) FROM (SELECT product_id, count(*) AS n FROM products GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'sellers', 'primary_key', 'seller_id', coalesce(sum(n), 0) FROM (SELECT seller_id, count(*) AS n FROM sellers GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'category_translation', 'primary_key', 'product_category_name', coalesce(sum(n), 0) FROM (SELECT product_category_name, count(*) AS n FROM category_translation GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'order_items', 'foreign_key', 'order_id', count(*) FROM order_items WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'payments', 'foreign_key', 'order_id', count(*) FROM payments WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_reviews', 'foreign_key', 'order_id', count(*) FROM order_reviews WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'foreign_key', 'product_id', count(*) FROM order_items WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'foreign_key', 'seller_id', count(*) FROM order_items WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'shop_orders', 'foreign_key', 'customer_id', count(*) FROM shop_orders WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
) WHERE violations > 0
