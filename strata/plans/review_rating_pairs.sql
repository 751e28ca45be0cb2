-- Complete reviews on the 1-5 scale averaged per user and product.
SELECT user_id, product_id, avg(score::DOUBLE) AS rating, count(*) AS n_reviews
FROM reviews
WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND profile_name IS NOT NULL
  AND helpfulness_numerator IS NOT NULL AND helpfulness_denominator IS NOT NULL AND score IS NOT NULL
  AND review_time IS NOT NULL AND summary IS NOT NULL AND text IS NOT NULL
  AND score BETWEEN 1 AND 5
GROUP BY user_id, product_id
