-- uses: preprocess_reviews
SELECT
    review_id,
    label,
    CASE
        WHEN row_number() OVER (PARTITION BY label ORDER BY sha256('42:' || review_id))
            <= round(count(*) OVER (PARTITION BY label) / 5) THEN 'test'
        ELSE 'train'
    END AS split
FROM preprocess_reviews
