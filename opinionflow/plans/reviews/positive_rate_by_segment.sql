-- uses: preprocess_reviews
SELECT
    dimension,
    segment,
    count(*) AS row_count,
    avg(label) AS positive_rate,
    (SELECT avg(label) FROM preprocess_reviews) AS overall_rate
FROM (SELECT label, secondary_category, is_new::VARCHAR AS is_new FROM preprocess_reviews)
UNPIVOT (segment FOR dimension IN (secondary_category, is_new))
GROUP BY dimension, segment
