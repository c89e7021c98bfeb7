-- Labelled reviews with their text measures, equal ones reduced to the first.
-- uses: raw_review_view
SELECT
    min(review_id) AS review_id,
    review_text, review_title, skin_tone, eye_color, skin_type, hair_color,
    product_id, product_name, brand_id, brand_name, loves_count, rating, review_count,
    size_label, variation_type, variation_value, ingredients, highlights, price_usd,
    limited_edition, is_new, online_only, out_of_stock, store_exclusive,
    primary_category, secondary_category, tertiary_category, child_count,
    CASE WHEN stars BETWEEN 1 AND 3 THEN 0 WHEN stars BETWEEN 4 AND 5 THEN 1 END AS label,
    length(coalesce(review_text, ''))::INT AS review_text_length,
    contains(coalesce(review_text, ''), '!')::INT AS has_exclamation,
    coalesce(
        len(regexp_extract_all(review_text, '[A-Z]')) / nullif(len(regexp_extract_all(review_text, '[A-Za-z]')), 0), 0
    ) AS caps_ratio,
    count(*) AS copies
FROM raw_review_view
GROUP BY ALL
