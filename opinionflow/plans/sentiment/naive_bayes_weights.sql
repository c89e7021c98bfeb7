-- uses: select_best_features
SELECT
    feature,
    ln((negative_sum + 0.1) / sum(negative_sum + 0.1) OVER ()) AS log_prob_negative,
    ln((positive_sum + 0.1) / sum(positive_sum + 0.1) OVER ()) AS log_prob_positive,
    log_prob_positive - log_prob_negative AS weight
FROM feature_class_sums
JOIN select_best_features USING (feature)
WHERE selected
