-- uses: split_reviews
SELECT
    review_id,
    label,
    (
        5 * (row_number() OVER (PARTITION BY label ORDER BY sha256('42:' || review_id)) - 1)
        // count(*) OVER (PARTITION BY label)
    )::INT AS fold
FROM split_reviews
WHERE split = 'train'
