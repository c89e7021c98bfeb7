-- Every review with its stars and its product's columns; NaN counts as null.
SELECT
    r.* EXCLUDE (label_rating, product_name, brand_name, price_usd)
        REPLACE (if(isnan(helpfulness), NULL, helpfulness) AS helpfulness),
    CASE WHEN regexp_full_match(label_rating, ' *[+-]?[0-9]+(\.0*)? *') THEN try_cast(label_rating AS INT) END AS stars,
    p.* EXCLUDE (product_id) REPLACE (
        if(isnan(p.rating), NULL, p.rating) AS rating,
        if(isnan(p.review_count), NULL, p.review_count) AS review_count,
        if(isnan(p.price_usd), NULL, p.price_usd) AS price_usd,
        if(isnan(p.value_price_usd), NULL, p.value_price_usd) AS value_price_usd,
        if(isnan(p.sale_price_usd), NULL, p.sale_price_usd) AS sale_price_usd,
        if(isnan(p.child_max_price), NULL, p.child_max_price) AS child_max_price,
        if(isnan(p.child_min_price), NULL, p.child_min_price) AS child_min_price
    )
FROM reviews r
LEFT JOIN products p ON p.product_id = r.product_id
