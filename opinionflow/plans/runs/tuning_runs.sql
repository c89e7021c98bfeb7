-- The tuning runs with their tags and metrics as plain columns; NaN counts as null.
SELECT
    run_id,
    run_name,
    start_time,
    end_time,
    tags['model'] AS model,
    tags['method'] AS method,
    tags['is_best'] = 'true' AS is_best,
    CASE
        WHEN regexp_full_match(params['n_candidates_total'], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN params['n_candidates_total']::DOUBLE
    END AS n_candidates_total,
    if(isnan(metrics['cv_mean_f1_macro']), NULL, metrics['cv_mean_f1_macro']) AS mean_score,
    list_transform(range(5), lambda fold: metrics['cv_fold' || fold || '_f1_macro'])
        .list_filter(lambda score: NOT isnan(score)) AS fold_scores,
    if(isnan(metrics['test_f1_macro']), NULL, metrics['test_f1_macro']) AS test_f1_macro,
    if(isnan(metrics['test_f1_weighted']), NULL, metrics['test_f1_weighted']) AS test_f1_weighted,
    if(isnan(metrics['test_accuracy']), NULL, metrics['test_accuracy']) AS test_accuracy,
    if(isnan(metrics['test_precision']), NULL, metrics['test_precision']) AS test_precision,
    if(isnan(metrics['test_recall']), NULL, metrics['test_recall']) AS test_recall,
    if(isnan(metrics['fit_time_seconds']), NULL, metrics['fit_time_seconds']) AS fit_time_seconds
FROM tracked_runs
WHERE experiment = 'hyperparameter_tuning'
