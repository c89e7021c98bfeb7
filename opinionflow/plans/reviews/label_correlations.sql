-- uses: numeric_review_values
SELECT
    feature,
    count(value) AS pair_rows,
    nullif(corr(value, label), 'NaN') AS correlation,
    row_number() OVER (ORDER BY round(correlation, 9) NULLS LAST, feature)::INT AS correlation_rank
FROM numeric_review_values
GROUP BY feature
