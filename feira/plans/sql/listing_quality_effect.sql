-- Products, delivered revenue and order scores per band of photo count and description length.
WITH p AS (
    SELECT product_id,
           CASE WHEN product_photos_qty >= 4 THEN 4 WHEN product_photos_qty >= 2 THEN 2 ELSE 0 END AS photos_from,
           CASE WHEN product_description_lenght >= 1000 THEN 1000 WHEN product_description_lenght >= 500 THEN 500
                WHEN product_description_lenght >= 250 THEN 250 ELSE 0 END AS description_from
    FROM products
    WHERE product_photos_qty IS NOT NULL AND product_description_lenght IS NOT NULL
      AND NOT isnan(product_photos_qty::DOUBLE) AND NOT isnan(product_description_lenght::DOUBLE)
), i AS (
    SELECT DISTINCT i.* FROM order_items i JOIN shop_orders s USING (order_id) WHERE s.order_status = 'delivered'
), sold AS (
    SELECT photos_from, description_from, sum(price) AS revenue FROM i JOIN p USING (product_id) GROUP BY ALL
), scored AS (
    SELECT photos_from, description_from, count(*) AS n, avg(score) AS mean_score
    FROM (SELECT DISTINCT order_id, photos_from, description_from FROM i JOIN p USING (product_id))
    JOIN (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY order_id) USING (order_id)
    GROUP BY ALL
)
SELECT photos_from, description_from, count(*) AS n_products,
       CAST(coalesce(any_value(revenue), 0) AS DECIMAL(22,2)) AS revenue,
       coalesce(any_value(n), 0) AS n_scored_orders, any_value(mean_score) AS mean_score
FROM p LEFT JOIN sold USING (photos_from, description_from) LEFT JOIN scored USING (photos_from, description_from)
GROUP BY photos_from, description_from
