-- uses: numeric_review_values
WITH points AS (
    SELECT * FROM numeric_review_values
    WHERE feature IN ('review_text_length', 'caps_ratio', 'loves_count', 'price_usd') AND value IS NOT NULL
), ranges AS (
    SELECT
        feature,
        label,
        count(*) AS n,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM points
    GROUP BY ALL
), binned AS (
    SELECT feature, label, least(floor((value - lo) * 50 / (hi - lo)), 49) AS bin_no, count(*) AS found
    FROM points
    JOIN ranges USING (feature, label)
    GROUP BY ALL
)
SELECT
    feature,
    label,
    bin_no::INT AS bin_no,
    lo + bin_no * ((hi - lo) / 50) AS bin_start,
    (hi - lo) / 50 AS bin_width,
    coalesce(found, 0) AS row_count,
    row_count / (n * bin_width) AS density
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges)
LEFT JOIN binned USING (feature, label, bin_no)
