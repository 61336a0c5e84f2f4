-- Reviews with the buyer's state, postal prefix and the prefix's lowest (lat, lng) point.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
g AS (SELECT geolocation_zip_code_prefix AS z, min({'lat': geolocation_lat, 'lng': geolocation_lng}) AS pt
      FROM geolocation GROUP BY 1)
SELECT r.review_id, r.order_id, r.review_score, b.customer_state, b.customer_zip_code_prefix,
       g.pt.lat AS geolocation_lat, g.pt.lng AS geolocation_lng
FROM order_reviews r JOIN o USING (order_id) JOIN buyers b USING (customer_id)
LEFT JOIN g ON g.z = b.customer_zip_code_prefix
