-- Each feature's sum within both labels, and its mean, over the train rows.
-- uses: assemble_feature_matrix
SELECT
    feature,
    sum(feature_value * (1 - label)) AS negative_sum,
    sum(feature_value * label) AS positive_sum,
    sum(feature_value) / (SELECT count(*) FROM split_reviews WHERE split = 'train') AS train_mean
FROM assemble_feature_matrix
WHERE split = 'train'
GROUP BY feature
