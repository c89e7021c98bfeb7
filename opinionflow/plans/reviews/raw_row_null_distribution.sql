-- uses: raw_review_cells
WITH gaps AS (
    SELECT row_id AS review_id, (count(*) - count(value))::INT AS null_columns FROM raw_review_cells GROUP BY row_id
)
SELECT
    null_columns,
    count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM reviews) AS pct,
    null_columns >= 32 AS is_sparse,
    count(*) - count(stars) AS null_stars_rows,
    count(*) - count(product_id) AS null_product_rows
FROM gaps
JOIN raw_review_view USING (review_id)
GROUP BY null_columns
