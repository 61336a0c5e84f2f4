-- Long-form category indicators per product, with one indicator for a missing category.
WITH cats AS (SELECT DISTINCT product_category_name AS c FROM products WHERE product_category_name IS NOT NULL)
SELECT p.product_id, 'product_category_name=' || cats.c AS feature,
       CAST(coalesce(p.product_category_name = cats.c, false) AS INTEGER) AS value
FROM products p, cats
UNION ALL
SELECT product_id, 'product_category_name=null', CAST(product_category_name IS NULL AS INTEGER) FROM products
