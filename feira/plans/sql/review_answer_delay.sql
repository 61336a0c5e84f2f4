-- Hours from review creation to answer per score and creation month: count, mean, and median of whole hours.
WITH r AS (SELECT DISTINCT review_id, review_score, review_creation_date, review_answer_timestamp FROM order_reviews
           WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL AND review_score IS NOT NULL),
h AS (SELECT CAST(review_score AS INTEGER) AS review_score, strftime(review_creation_date, '%Y-%m') AS creation_month,
             CAST(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS DOUBLE) / 3600000000.0 AS hours
      FROM r)
SELECT review_score, creation_month, count(*) AS n_reviews, avg(hours) AS mean_answer_hours,
       quantile_cont(floor(hours), 0.5) AS median_answer_hours
FROM h GROUP BY 1, 2
