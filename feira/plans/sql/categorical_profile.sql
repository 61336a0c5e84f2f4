-- Value counts of buyer state and city in one long table.
WITH v AS (SELECT 'customer_state' AS column_name, customer_state AS value FROM buyers
           UNION ALL SELECT 'customer_city', customer_city FROM buyers),
c AS (SELECT column_name, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n_rows,
       100.0 * (CAST(n_rows AS DOUBLE) / CAST(sum(n_rows) OVER (PARTITION BY column_name) AS DOUBLE)) AS pct FROM c
