-- uses: numeric_review_values
WITH measures AS (
    SELECT * FROM numeric_review_values
    WHERE feature IN (
        'loves_count', 'rating', 'review_count', 'price_usd', 'child_count', 'review_text_length', 'caps_ratio'
    )
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS pair_rows,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM measures a
JOIN measures b ON a.review_id = b.review_id AND a.feature < b.feature
GROUP BY ALL
