-- uses: naive_bayes_weights
WITH model AS (
    SELECT feature, weight, train_mean FROM naive_bayes_weights JOIN feature_class_sums USING (feature)
), present AS (
    SELECT * FROM assemble_feature_matrix JOIN model USING (feature) WHERE split = 'test'
), totals AS (
    SELECT review_id, coalesce(sum(weight * train_mean), 0) AS own, (SELECT sum(weight * train_mean) FROM model) AS base
    FROM (SELECT review_id FROM split_reviews WHERE split = 'test')
    LEFT JOIN present USING (review_id)
    GROUP BY review_id
)
SELECT review_id, feature, feature_value, weight * (feature_value - train_mean) AS contribution FROM present
UNION ALL SELECT review_id, '(absent)', NULL, own - base FROM totals
UNION ALL SELECT review_id, '(base)', NULL, base FROM totals
