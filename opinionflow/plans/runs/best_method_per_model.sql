-- uses: tuning_runs
SELECT DISTINCT ON (model) model, method, run_id, test_f1_macro, fit_time_seconds, n_candidates_total
FROM tuning_runs
WHERE is_best AND model IS NOT NULL
ORDER BY test_f1_macro DESC NULLS LAST, fit_time_seconds NULLS LAST, start_time DESC, run_id
