-- Per buyer state: review count, mean score and the state's lowest (prefix, lat, lng) point.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
r AS (SELECT b.customer_state, r.review_score FROM order_reviews r JOIN o USING (order_id) JOIN buyers b USING (customer_id)),
s AS (SELECT customer_state, count(*) AS n_reviews, avg(CAST(review_score AS DOUBLE)) AS mean_score FROM r GROUP BY 1),
g AS (SELECT geolocation_state, min({'z': geolocation_zip_code_prefix, 'lat': geolocation_lat, 'lng': geolocation_lng}) AS pt
      FROM geolocation GROUP BY 1)
SELECT s.customer_state, n_reviews, mean_score, g.pt.lat AS lat, g.pt.lng AS lng
FROM s LEFT JOIN g ON g.geolocation_state = s.customer_state
