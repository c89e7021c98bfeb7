-- uses: clean_search_results, extract_page_text
SELECT
    request_id,
    source_no,
    s.url,
    title,
    f.fetch_id,
    left(page_text, 60000) AS source_text,
    coalesce(length(source_text), 0)::INT AS chars,
    if(f.fetch_id IS NULL, 'download', page.error) AS error
FROM clean_search_results s
JOIN (SELECT DISTINCT request_id, requested_at FROM topic_requests) USING (request_id)
ASOF LEFT JOIN (SELECT url, fetched_at, max(fetch_id) AS fetch_id FROM page_fetches GROUP BY ALL) f
    ON f.url = s.url AND requested_at >= f.fetched_at
LEFT JOIN extract_page_text page ON page.fetch_id = f.fetch_id
WHERE source_no > 0
