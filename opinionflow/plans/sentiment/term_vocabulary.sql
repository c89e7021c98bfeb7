-- uses: review_terms
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
    total_count,
    doc_count,
    ln((1 + (SELECT count(*) FROM split_reviews WHERE split = 'train')) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count
    FROM review_terms
    WHERE split = 'train'
    GROUP BY term
    ORDER BY total_count DESC, term
    LIMIT 50000
)
