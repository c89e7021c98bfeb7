-- With an empty cache, every wanted page is a miss and is read from its latest download.
-- uses: clean_search_results, extract_page_text
SELECT
    url,
    'miss' AS outcome,
    page_text,
    if(page_text IS NULL, NULL, (SELECT max(fetched_at) FROM page_fetches) + INTERVAL 168 HOURS) AS expires_at
FROM (SELECT DISTINCT url FROM clean_search_results WHERE source_no > 0)
LEFT JOIN (SELECT DISTINCT ON (url) url, fetch_id FROM page_fetches ORDER BY fetched_at DESC, fetch_id DESC) USING (url)
LEFT JOIN extract_page_text USING (url, fetch_id)
