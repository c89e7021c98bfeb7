-- uses: lowered_review_texts
SELECT
    label,
    row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, word)::INT AS word_rank,
    word,
    count(*) AS occurrences
FROM (
    SELECT label, unnest(regexp_extract_all(text, 'not_[a-z]+|[a-z]+')) AS word
    FROM lowered_review_texts
    WHERE part = 'review_text'
)
WHERE length(word) > 2
GROUP BY label, word
QUALIFY word_rank <= 20
