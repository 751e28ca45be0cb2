-- Per product: distinct reviews, mean score over them, distinct reviewers and latest review time.
WITH one AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_time) = 1)
SELECT product_id, count(DISTINCT review_id) AS n_reviews, avg(score::DOUBLE) AS mean_score,
       count(DISTINCT user_id) AS n_users, max(review_time) AS last_review_time
FROM one GROUP BY product_id
