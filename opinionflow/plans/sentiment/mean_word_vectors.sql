-- uses: clean_review_text_light
WITH known AS (
    SELECT review_id, vector
    FROM (
        SELECT review_id, unnest(string_split(light_text || ' ' || light_title, ' ')) AS word
        FROM clean_review_text_light
    )
    JOIN lexicon USING (word)
    WHERE word <> '' AND len(vector) = 300 AND len(list_filter(vector, lambda number: isfinite(number))) = 300
), positions AS (
    SELECT review_id, place, avg(number::DOUBLE) AS mean, count(*) AS tokens
    FROM (SELECT review_id, unnest(vector) AS number, generate_subscripts(vector, 1) AS place FROM known)
    GROUP BY ALL
), means AS (
    SELECT review_id, max(tokens) AS tokens, list(mean ORDER BY place) AS vector FROM positions GROUP BY review_id
)
SELECT review_id, coalesce(tokens, 0)::INT AS known_tokens, coalesce(vector, repeat([0::DOUBLE], 300)) AS vector
FROM clean_review_text_light
LEFT JOIN means USING (review_id)
