-- uses: term_vocabulary
SELECT
    review_id,
    split,
    term,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
FROM review_terms
JOIN term_vocabulary USING (term)
