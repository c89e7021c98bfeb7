-- How often each term occurs in each review's cleaned text and title.
-- uses: clean_review_text, split_reviews
SELECT review_id, split, term, count(*) AS term_count
FROM (
    SELECT review_id, unnest(regexp_extract_all(lower(clean_text || ' ' || clean_title), '[\pL\pN_]{2,}')) AS term
    FROM clean_review_text
)
JOIN split_reviews USING (review_id)
GROUP BY ALL
