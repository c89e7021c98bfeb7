-- uses: feature_class_sums
WITH shares AS (
    SELECT label, count(*) / sum(count(*)) OVER () AS share FROM split_reviews WHERE split = 'train' GROUP BY label
), cells AS (
    SELECT
        feature,
        unnest([0, 1]) AS label,
        unnest([negative_sum, positive_sum]) AS observed,
        negative_sum + positive_sum AS total
    FROM feature_class_sums
)
SELECT
    feature,
    feature[6:] AS display_name,
    sum((observed - total * share) ** 2 / (total * share)) AS chi2,
    row_number() OVER (ORDER BY printf('%.8e', chi2)::DOUBLE DESC, feature) <= 5000 AS selected
FROM cells
JOIN shares USING (label)
GROUP BY feature
