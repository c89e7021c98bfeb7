-- uses: preprocess_reviews
SELECT
    label,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER () AS pct,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight,
    avg(review_text_length) AS mean_length,
    median(review_text_length) AS median_length,
    max(review_text_length) AS max_length,
    100 * avg(has_exclamation) AS exclamation_pct
FROM preprocess_reviews
GROUP BY label
