-- uses: naive_bayes_weights
WITH means AS (
    SELECT
        feature,
        abs(weight) * (coalesce(sum(abs(feature_value - train_mean)), 0) + (n - count(review_id)) * abs(train_mean)) / n
            AS mean_abs_contribution,
        weight * (coalesce(sum(feature_value), 0) / n - train_mean) AS mean_contribution
    FROM (SELECT *, (SELECT count(*) FROM split_reviews WHERE split = 'test') AS n FROM naive_bayes_weights)
    JOIN feature_class_sums USING (feature)
    LEFT JOIN (SELECT * FROM assemble_feature_matrix WHERE split = 'test') USING (feature)
    GROUP BY feature, weight, train_mean, n
)
SELECT
    ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY printf('%.8e', size)::DOUBLE DESC, feature)::INT AS feature_rank,
    feature,
    feature[6:] AS display_name,
    mean_abs_contribution,
    mean_contribution
FROM (
    SELECT *, unnest(['absolute', 'signed']) AS ranking, unnest([mean_abs_contribution, abs(mean_contribution)]) AS size
    FROM means
)
QUALIFY feature_rank <= 20
