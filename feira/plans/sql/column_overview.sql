-- Per product column: type, nulls, distinct text values and correlation with product weight.
WITH s AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE product_id IS NULL) AS n0, count(DISTINCT product_id) AS d0,
           count(*) FILTER (WHERE product_category_name IS NULL) AS n1, count(DISTINCT product_category_name) AS d1,
           count(*) FILTER (WHERE product_name_lenght IS NULL) AS n2,
           count(*) FILTER (WHERE product_description_lenght IS NULL) AS n3,
           count(*) FILTER (WHERE product_photos_qty IS NULL) AS n4,
           count(*) FILTER (WHERE product_weight_g IS NULL) AS n5,
           count(*) FILTER (WHERE product_length_cm IS NULL) AS n6,
           count(*) FILTER (WHERE product_height_cm IS NULL) AS n7,
           count(*) FILTER (WHERE product_width_cm IS NULL) AS n8
    FROM products
), c AS (
    SELECT 'product_name_lenght' AS col, CAST(product_name_lenght AS DOUBLE) AS x, CAST(product_weight_g AS DOUBLE) AS y FROM products
    UNION ALL SELECT 'product_description_lenght', product_description_lenght, product_weight_g FROM products
    UNION ALL SELECT 'product_photos_qty', product_photos_qty, product_weight_g FROM products
    UNION ALL SELECT 'product_weight_g', product_weight_g, product_weight_g FROM products
    UNION ALL SELECT 'product_length_cm', product_length_cm, product_weight_g FROM products
    UNION ALL SELECT 'product_height_cm', product_height_cm, product_weight_g FROM products
    UNION ALL SELECT 'product_width_cm', product_width_cm, product_weight_g FROM products
), r AS (
    SELECT col, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
                     THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS corr
    FROM c WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY col
), rows AS (
    SELECT 'product_id' AS column_name, 'string' AS data_type, n0 AS null_count, d0 AS distinct_count, n FROM s
    UNION ALL SELECT 'product_category_name', 'string', n1, d1, n FROM s
    UNION ALL SELECT 'product_name_lenght', 'float', n2, 0, n FROM s
    UNION ALL SELECT 'product_description_lenght', 'float', n3, 0, n FROM s
    UNION ALL SELECT 'product_photos_qty', 'smallint', n4, 0, n FROM s
    UNION ALL SELECT 'product_weight_g', 'float', n5, 0, n FROM s
    UNION ALL SELECT 'product_length_cm', 'float', n6, 0, n FROM s
    UNION ALL SELECT 'product_height_cm', 'float', n7, 0, n FROM s
    UNION ALL SELECT 'product_width_cm', 'float', n8, 0, n FROM s
)
SELECT column_name, data_type, null_count, CAST(null_count AS DOUBLE) / CAST(n AS DOUBLE) AS null_fraction,
       CAST(distinct_count AS BIGINT) AS distinct_count, r.corr AS label_corr
FROM rows LEFT JOIN r ON r.col = rows.column_name
