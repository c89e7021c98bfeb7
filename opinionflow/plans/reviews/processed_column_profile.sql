-- uses: preprocess_reviews
WITH cells AS (
    SELECT column_name, nullif(cell.value, '') AS value, cell.is_string
    FROM (SELECT {'value': COLUMNS(*)::VARCHAR, 'is_string': typeof(COLUMNS(*)) = 'VARCHAR'} FROM preprocess_reviews)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE review_id)))
)
SELECT
    column_name,
    CASE
        WHEN column_name = 'label' THEN 'target'
        WHEN column_name IN ('product_id', 'brand_id', 'product_name', 'brand_name') THEN 'id'
        WHEN bool_or(is_string) THEN if(avg(length(value)) > 15, 'text', 'categorical')
        ELSE if(bool_or(try_cast(value AS DOUBLE) NOT IN (0, 1)), 'numeric', 'boolean')
    END AS column_role,
    count(*) - count(value) AS missing_count,
    100 * missing_count / count(*) AS missing_pct,
    avg(length(value)) FILTER (is_string) AS mean_length,
    CASE WHEN column_role = 'categorical' THEN count(DISTINCT value) END AS distinct_count
FROM cells
GROUP BY column_name
