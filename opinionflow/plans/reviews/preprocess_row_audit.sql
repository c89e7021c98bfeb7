-- uses: distinct_reviews, preprocess_reviews
WITH present AS (
    SELECT 1 AS step_no, label, copies FROM distinct_reviews
    UNION ALL SELECT 2, label, 1 FROM distinct_reviews
    UNION ALL SELECT 3, label, 1 FROM distinct_reviews WHERE label IS NOT NULL
    UNION ALL SELECT 4, label, 1 FROM preprocess_reviews
)
SELECT
    step_no,
    step,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(lag(row_count) OVER (ORDER BY step_no) - row_count, 0) AS removed_rows,
    coalesce(sum(copies) FILTER (label = 0), 0)::BIGINT AS negative_rows,
    coalesce(sum(copies) FILTER (label = 1), 0)::BIGINT AS positive_rows,
    coalesce(sum(copies) FILTER (label IS NULL), 0)::BIGINT AS unlabelled_rows
FROM (VALUES (1, 'loaded'), (2, 'deduplicated'), (3, 'labelled'), (4, 'complete')) steps (step_no, step)
LEFT JOIN present USING (step_no)
GROUP BY step_no, step
