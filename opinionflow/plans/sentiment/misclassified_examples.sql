-- uses: naive_bayes_predictions
WITH wrong AS (
    SELECT * FROM naive_bayes_predictions WHERE predicted <> label ORDER BY review_id LIMIT 5
), explained AS (
    SELECT
        review_id, cells.label, predicted, feature, weight * (coalesce(feature_value, 0) - train_mean) AS contribution
    FROM (SELECT *, unnest((SELECT list(feature) FROM naive_bayes_weights)) AS feature FROM wrong) cells
    JOIN naive_bayes_weights USING (feature)
    JOIN feature_class_sums USING (feature)
    LEFT JOIN assemble_feature_matrix USING (review_id, feature)
)
SELECT
    review_id,
    row_number() OVER (PARTITION BY review_id ORDER BY printf('%.8e', abs(contribution))::DOUBLE DESC, feature)::INT
        AS feature_rank,
    explained.label,
    predicted,
    regexp_replace(review_text || ' ' || review_title, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
        AS original_text,
    trim(clean_text || ' ' || clean_title) AS cleaned_text,
    feature,
    contribution
FROM explained
JOIN preprocess_reviews USING (review_id)
JOIN clean_review_text USING (review_id)
QUALIFY feature_rank <= 15
