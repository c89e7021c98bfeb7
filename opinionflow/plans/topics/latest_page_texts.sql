-- Each address's latest readable download, and whether it is still fresh at the time of the last download.
-- uses: extract_page_text
SELECT DISTINCT ON (url)
    url,
    fetch_id,
    page_text,
    fetched_at + INTERVAL 168 HOURS AS expires_at,
    expires_at > (SELECT max(fetched_at) FROM page_fetches) AS is_fresh
FROM extract_page_text
JOIN page_fetches USING (fetch_id, url)
WHERE error IS NULL
ORDER BY fetched_at DESC, fetch_id DESC
