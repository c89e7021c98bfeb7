-- uses: preprocess_reviews
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT AS value_rank,
    category,
    count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM preprocess_reviews) AS pct
FROM preprocess_reviews
UNPIVOT (category FOR column_name IN (skin_tone, skin_type, primary_category, secondary_category))
GROUP BY column_name, category
QUALIFY value_rank <= 5
