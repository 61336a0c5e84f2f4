-- Reviews and mean score per category and review creation month; a review counts once per category of its order.
WITH c AS (SELECT DISTINCT i.order_id, p.product_category_name
           FROM order_items i JOIN products p ON p.product_id = i.product_id
           WHERE p.product_category_name IS NOT NULL),
r AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date FROM order_reviews
      WHERE review_score IS NOT NULL AND review_creation_date IS NOT NULL)
SELECT c.product_category_name, strftime(r.review_creation_date, '%Y-%m') AS review_month, count(*) AS n_reviews,
       avg(CAST(r.review_score AS DOUBLE)) AS mean_score
FROM r JOIN c ON c.order_id = r.order_id
GROUP BY 1, 2
