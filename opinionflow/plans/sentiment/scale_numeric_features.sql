-- uses: numeric_review_values, split_reviews
WITH points AS (
    SELECT review_id, split, feature, value FROM numeric_review_values JOIN split_reviews USING (review_id)
), filled AS (
    SELECT review_id, split, feature, coalesce(value, middle) AS imputed
    FROM points
    JOIN (
        SELECT feature, median(value) AS middle FROM points WHERE split = 'train' AND value IS NOT NULL GROUP BY feature
    ) USING (feature)
), fitted AS (
    SELECT
        feature,
        min(imputed) AS lo,
        max(imputed) AS hi,
        avg(imputed) AS mean,
        stddev_pop(imputed) AS deviation,
        quantile_cont(imputed, [0.25, 0.5, 0.75]) AS quartiles
    FROM filled
    WHERE split = 'train'
    GROUP BY feature
)
SELECT
    filled.*,
    (imputed - lo) / if(hi = lo, 1, hi - lo) AS minmax,
    (imputed - mean) / if(hi = lo, 1, deviation) AS standard,
    (imputed - quartiles[2]) / coalesce(nullif(quartiles[3] - quartiles[1], 0), 1) AS robust
FROM filled
JOIN fitted USING (feature)
