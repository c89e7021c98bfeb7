-- uses: raw_review_cells
SELECT
    column_name,
    CASE
        WHEN column_name = 'stars' THEN 'target'
        WHEN column_name IN (
            'review_id', 'author_id', 'product_id', 'brand_id', 'product_name', 'brand_name', 'variation_desc'
        ) THEN 'id'
        WHEN bool_or(is_string) THEN if(avg(length(value)) > 50, 'text', 'categorical')
        ELSE if(bool_or(try_cast(value AS DOUBLE) NOT IN (0, 1)), 'numeric', 'boolean')
    END AS column_role,
    count(*) - count(value) AS null_count,
    100 * null_count / count(*) AS null_pct,
    avg(length(value)) FILTER (is_string) AS mean_length
FROM raw_review_cells
GROUP BY column_name
