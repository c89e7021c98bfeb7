-- uses: clean_search_results, latest_page_texts
SELECT
    url,
    request_count,
    CASE WHEN is_fresh THEN 'hit' WHEN NOT is_fresh THEN 'expired' ELSE 'absent' END AS status,
    fetch_id,
    expires_at
FROM (
    SELECT url, count(DISTINCT request_id) AS request_count FROM clean_search_results WHERE source_no > 0 GROUP BY url
)
LEFT JOIN latest_page_texts USING (url)
