-- uses: lowered_review_texts
WITH cleaned AS (
    SELECT review_id, part, text
        .regexp_replace('<[^>]+>', ' ', 'g')
        .regexp_replace('(https?://|www\.)[^\t-\r\x{85}\p{Z}]+', ' ', 'g')
        .regexp_extract_all('[a-z]+')
        .array_to_string(' ') AS text
    FROM lowered_review_texts
)
SELECT
    review_id,
    coalesce(max(text) FILTER (part = 'review_text'), '') AS light_text,
    coalesce(max(text) FILTER (part = 'review_title'), '') AS light_title
FROM cleaned
GROUP BY review_id
