-- uses: tuning_runs
SELECT
    run_id,
    model,
    method,
    mean_score,
    CASE WHEN list_count(fold_scores) = 5 THEN list_stddev_pop(fold_scores) END AS std_score,
    rank() OVER (PARTITION BY model, method ORDER BY mean_score DESC NULLS LAST) AS score_rank
FROM tuning_runs
WHERE model IS NOT NULL AND method IS NOT NULL
