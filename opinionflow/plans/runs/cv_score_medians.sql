-- uses: tuning_runs
SELECT
    model,
    method,
    count(*) AS run_count,
    min(mean_score) AS min_score,
    median(mean_score) AS median_score,
    max(mean_score) AS max_score
FROM tuning_runs
WHERE model IS NOT NULL AND method IS NOT NULL AND mean_score IS NOT NULL
GROUP BY model, method
