-- uses: split_reviews
WITH cells AS (
    SELECT
        review_id,
        split,
        unnest(range(7)) AS column_no,
        unnest([
            'skin_tone', 'eye_color', 'skin_type', 'hair_color',
            'variation_type', 'secondary_category', 'tertiary_category'
        ]) AS column_name,
        coalesce(unnest([
            skin_tone, eye_color, skin_type, hair_color, variation_type, secondary_category, tertiary_category
        ]), 'unknown') AS category
    FROM preprocess_reviews
    JOIN split_reviews USING (review_id)
), slots AS (
    SELECT column_no, category, (row_number() OVER (ORDER BY column_no, category) - 1)::INT AS slot
    FROM (SELECT DISTINCT column_no, category FROM cells WHERE split = 'train')
)
SELECT review_id, split, column_name, category, slot FROM cells JOIN slots USING (column_no, category)
