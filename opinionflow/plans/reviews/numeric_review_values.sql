-- One row per processed review and numeric feature.
-- uses: preprocess_reviews
SELECT review_id, label, feature, value
FROM (
    SELECT review_id, label, COLUMNS([
        'loves_count', 'rating', 'review_count', 'price_usd', 'limited_edition', 'is_new', 'online_only',
        'out_of_stock', 'store_exclusive', 'child_count', 'review_text_length', 'has_exclamation', 'caps_ratio'
    ])::DOUBLE
    FROM preprocess_reviews
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (review_id, label))))
