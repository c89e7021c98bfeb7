-- uses: lowered_review_texts
WITH pieces AS (
    SELECT review_id, part, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(text, '[a-z]+(?:[''’][a-z]+)*|[^a-z]+') AS found FROM lowered_review_texts)
), expanded AS (
    SELECT review_id, part, string_agg(coalesce(nullif(expansion, ''), piece), '' ORDER BY place) AS text
    FROM pieces
    LEFT JOIN (SELECT * FROM lexicon WHERE regexp_matches(word, '^[a-z]')) ON word = piece
    GROUP BY ALL
), marked AS (
    SELECT review_id, part, text
        .regexp_replace('<[^>]+>', ' ', 'g')
        .regexp_replace('(https?://|www\.)[^\t-\r\x{85}\p{Z}]+', ' ', 'g')
        .regexp_replace('(^|[^\pL\pN_])(not|never|no)[\t-\r\x{85}\p{Z}]+([\pL\pN_]+)', '\1NOT_\3', 'g') AS text
    FROM expanded
), listed AS (
    SELECT
        review_id,
        part,
        regexp_extract_all(text, 'NOT_[\pL\pN_]+') AS negated,
        regexp_extract_all(regexp_replace(text, 'NOT_[\pL\pN_]+', ' ', 'g'), '[a-z]+') AS plain
    FROM marked
), tokens AS (
    SELECT review_id, part, 0 AS kind, place, coalesce(nullif(lemma, ''), token) AS token
    FROM (SELECT review_id, part, unnest(plain) AS token, generate_subscripts(plain, 1) AS place FROM listed)
    LEFT JOIN lexicon ON word = token
    WHERE length(token) > 1 AND is_stop IS NOT TRUE
    UNION ALL
    SELECT review_id, part, 1, generate_subscripts(negated, 1), unnest(negated) FROM listed
)
SELECT
    review_id,
    coalesce(string_agg(token, ' ' ORDER BY kind, place) FILTER (part = 'review_text'), '') AS clean_text,
    coalesce(string_agg(token, ' ' ORDER BY kind, place) FILTER (part = 'review_title'), '') AS clean_title
FROM preprocess_reviews
LEFT JOIN tokens USING (review_id)
GROUP BY review_id
