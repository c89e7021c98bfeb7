-- uses: tuning_runs
SELECT DISTINCT ON (model, method)
    model, method, run_id, run_name, end_time,
    test_f1_macro, test_f1_weighted, test_accuracy, test_precision, test_recall, fit_time_seconds,
    count(*) OVER (PARTITION BY model, method) AS best_run_count
FROM tuning_runs
WHERE is_best AND model IS NOT NULL AND method IS NOT NULL
ORDER BY end_time DESC NULLS LAST, start_time DESC, run_id
