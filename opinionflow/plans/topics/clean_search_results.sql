WITH requests AS (
    SELECT DISTINCT *, regexp_matches(coalesce(topic, ''), '[^\t-\r\x{85}\p{Z}]') AS has_topic FROM topic_requests
), listed AS (
    SELECT *, coalesce(nullif(result.href, ''), result.url) AS address
    FROM (SELECT *, unnest(results) AS result, generate_subscripts(results, 1) AS place FROM requests WHERE has_topic)
    WHERE address <> ''
    QUALIFY place = min(place) OVER (PARTITION BY request_id, address)
), kept AS (
    SELECT
        request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS source_no,
        address AS url,
        coalesce(result.title, '') AS title,
        coalesce(result.body, '') AS snippet
    FROM listed
    QUALIFY source_no <= if(n_sources >= 1, n_sources, 3)
)
SELECT
    request_id,
    coalesce(source_no, 0) AS source_no,
    url,
    title,
    snippet,
    CASE
        WHEN NOT has_topic THEN 'empty_topic'
        WHEN results IS NULL THEN 'search_failed'
        WHEN url IS NULL THEN 'no_results'
    END AS error
FROM requests
LEFT JOIN kept USING (request_id)
