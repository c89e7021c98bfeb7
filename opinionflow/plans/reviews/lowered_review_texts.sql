-- Texts and titles in lower case. Unicode lowers a dotted capital I to two code points, DuckDB to one.
-- uses: preprocess_reviews
SELECT review_id, label, part, lower(replace(text, 'İ', 'i' || chr(775))) AS text
FROM (SELECT review_id, label, review_text, review_title FROM preprocess_reviews)
UNPIVOT (text FOR part IN (review_text, review_title))
