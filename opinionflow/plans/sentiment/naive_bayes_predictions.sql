-- uses: naive_bayes_weights
SELECT review_id, label, coalesce(total, 0) AS score, (score > 0)::INT AS predicted
FROM split_reviews
LEFT JOIN (
    SELECT review_id, sum(weight * feature_value) AS total
    FROM assemble_feature_matrix
    JOIN naive_bayes_weights USING (feature)
    GROUP BY review_id
) USING (review_id)
WHERE split = 'test'
