WITH stripped AS (
    SELECT DISTINCT fetch_id, url, html, html
        .regexp_replace('<!--.*?-->', ' ', 'gs')
        .regexp_replace('<script(\s[^>]*)?>.*?</script\s*>', ' ', 'gis')
        .regexp_replace('<style(\s[^>]*)?>.*?</style\s*>', ' ', 'gis')
        .regexp_replace('<head(\s[^>]*)?>.*?</head\s*>', ' ', 'gis')
        .regexp_replace('<header(\s[^>]*)?>.*?</header\s*>', ' ', 'gis')
        .regexp_replace('<nav(\s[^>]*)?>.*?</nav\s*>', ' ', 'gis')
        .regexp_replace('<aside(\s[^>]*)?>.*?</aside\s*>', ' ', 'gis')
        .regexp_replace('<footer(\s[^>]*)?>.*?</footer\s*>', ' ', 'gis')
        .regexp_replace('<table(\s[^>]*)?>.*?</table\s*>', ' ', 'gis')
        .regexp_replace('<(?i:div)(\s[^>]*)?\sclass="ad"[^>]*>.*?</(?i:div)\s*>', ' ', 'gs') AS page
    FROM page_fetches
), pieces AS (
    SELECT
        *,
        coalesce(regexp_extract_all(page, '(?is)<article(\s[^>]*)?>(.*?)</article\s*>', 2)[1], page) AS main,
        regexp_extract_all(regexp_replace(main, '<[^>]+>', ' ', 'g'), '&#?\w+;|[^&]+|&') AS parts,
        list_transform(parts, lambda part: coalesce(
            try_cast(regexp_extract(part, '^&#([0-9]+);$', 1) AS INT),
            try_cast('0x' || nullif(regexp_extract(part, '^&#[xX]([0-9a-fA-F]+);$', 1), '') AS INT),
            MAP {'&amp;': 38, '&lt;': 60, '&gt;': 62, '&quot;': 34, '&nbsp;': 160}[part]
        )) AS codes
    FROM stripped
), texts AS (
    SELECT *, list_zip(parts, codes)
        .list_transform(lambda p: if(p[2] BETWEEN 1 AND 1114111 AND p[2] NOT BETWEEN 55296 AND 57343, chr(p[2]), p[1]))
        .array_to_string('')
        .regexp_replace('[\t-\r\x{85}\p{Z}]+', ' ', 'g') AS text
    FROM pieces
)
SELECT
    fetch_id,
    url,
    nullif(trim(text), '') AS page_text,
    coalesce(length(page_text), 0)::INT AS chars,
    CASE WHEN coalesce(html, '') = '' THEN 'download' WHEN page_text IS NULL THEN 'no_text' END AS error
FROM texts
