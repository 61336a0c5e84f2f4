-- Distinct (message, label) pairs; label 1 for scores 4 and 5.
SELECT DISTINCT review_comment_message, CAST(review_score >= 4 AS INTEGER) AS label
FROM order_reviews WHERE review_comment_message IS NOT NULL
