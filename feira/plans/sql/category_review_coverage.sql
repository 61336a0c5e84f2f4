-- Reviews (one per distinct item row of the order), scored reviews and catalogue size per category.
WITH i AS (SELECT DISTINCT * FROM order_items),
j AS (SELECT p.product_category_name, r.review_score
      FROM order_reviews r JOIN i ON i.order_id = r.order_id JOIN products p ON p.product_id = i.product_id
      WHERE p.product_category_name IS NOT NULL),
c AS (SELECT product_category_name, count(*) AS n_reviews, count(review_score) AS n_scores FROM j GROUP BY 1),
n AS (SELECT product_category_name, count(DISTINCT product_id) AS n_products FROM products
      WHERE product_category_name IS NOT NULL GROUP BY 1)
SELECT c.product_category_name, CAST(n_reviews AS BIGINT) AS n_reviews, CAST(n_scores AS BIGINT) AS n_scores,
       CAST(coalesce(n_products, 0) AS BIGINT) AS n_products, n_reviews > 1000 AS selected
FROM c LEFT JOIN n USING (product_category_name)
