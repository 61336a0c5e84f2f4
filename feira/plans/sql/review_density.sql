-- Review counts and score sums per one-degree map cell.
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
g AS (SELECT geolocation_zip_code_prefix AS z, min({'lat': geolocation_lat, 'lng': geolocation_lng}) AS pt
      FROM geolocation GROUP BY 1),
l AS (SELECT r.review_score, g.pt.lat AS lat, g.pt.lng AS lng
      FROM order_reviews r JOIN o USING (order_id) JOIN buyers b USING (customer_id)
      JOIN g ON g.z = b.customer_zip_code_prefix)
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lng) AS INTEGER) AS cell_lng, count(*) AS n_reviews,
       CAST(sum(review_score) AS BIGINT) AS score_sum, CAST(sum(review_score) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_score
FROM l GROUP BY 1, 2
