WITH tagged AS (
    SELECT
        *,
        unnest(map_keys(tags)) AS comparison,
        unnest(map_values(tags)) AS variant,
        coalesce(regexp_replace(params['n_top_features'], '000$', 'k'), '?') AS kept,
        coalesce(params['n_components'], '?') AS components,
        if(isnan(metrics['test_f1_macro']), NULL, metrics['test_f1_macro']) AS test_f1_macro
    FROM tracked_runs
    WHERE experiment = 'sentiment_analysis'
)
SELECT
    comparison,
    run_id,
    variant,
    CASE comparison || ':' || variant
        WHEN 'feature_engineering:select_k_best' THEN 'sk_' || kept
        WHEN 'feature_engineering:truncated_svd' THEN 'svd_' || components
        WHEN 'feature_engineering:both' THEN 'both' || chr(10) || kept || '/' || components
        ELSE variant
    END AS config_label,
    row_number() OVER (PARTITION BY comparison ORDER BY test_f1_macro DESC NULLS LAST, start_time DESC, run_id)
        AS run_rank,
    test_f1_macro,
    if(isnan(metrics['test_f1_weighted']), NULL, metrics['test_f1_weighted']) AS test_f1_weighted,
    if(isnan(metrics['test_accuracy']), NULL, metrics['test_accuracy']) AS test_accuracy,
    if(isnan(metrics['test_precision']), NULL, metrics['test_precision']) AS test_precision,
    if(isnan(metrics['test_recall']), NULL, metrics['test_recall']) AS test_recall
FROM tagged
WHERE (comparison IN ('scalers_comparison', 'vectorizer_comparison', 'feature_engineering') AND variant <> '')
    OR (comparison = 'final' AND variant = 'selectk_5000')
