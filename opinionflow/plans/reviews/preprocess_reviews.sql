-- uses: distinct_reviews
SELECT * EXCLUDE (copies) REPLACE (
    coalesce(skin_tone, 'unknown') AS skin_tone,
    coalesce(eye_color, 'unknown') AS eye_color,
    coalesce(skin_type, 'unknown') AS skin_type,
    coalesce(hair_color, 'unknown') AS hair_color,
    coalesce(tertiary_category, 'unknown') AS tertiary_category,
    coalesce(variation_type, 'unknown') AS variation_type,
    coalesce(variation_value, 'unknown') AS variation_value,
    coalesce(size_label, 'unknown') AS size_label,
    coalesce(review_title, '') AS review_title,
    coalesce(highlights, '') AS highlights,
    coalesce(ingredients, '') AS ingredients
)
FROM distinct_reviews
WHERE label IS NOT NULL AND review_text IS NOT NULL AND product_id IS NOT NULL
