-- uses: tfidf_vectors, scale_numeric_features, one_hot_categories
SELECT review_id, split, label, feature, feature_value
FROM (
    SELECT review_id, 'vec__' || term AS feature, weight AS feature_value FROM tfidf_vectors
    UNION ALL SELECT review_id, 'num__' || feature, minmax FROM scale_numeric_features
    UNION ALL SELECT review_id, 'cat__' || column_name || '_' || category, 1 FROM one_hot_categories
)
JOIN split_reviews USING (review_id)
WHERE feature_value <> 0
