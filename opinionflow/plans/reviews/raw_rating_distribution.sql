-- uses: raw_review_view
SELECT stars, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM reviews) AS pct
FROM raw_review_view
WHERE stars IS NOT NULL
GROUP BY stars
