-- uses: tuning_runs
WITH cells AS (
    SELECT
        method,
        model,
        unnest(['test_f1_macro', 'fit_time_seconds', 'n_candidates_total']) AS measure,
        unnest([
            avg(test_f1_macro),
            avg(fit_time_seconds),
            first(n_candidates_total ORDER BY start_time DESC, run_id) FILTER (n_candidates_total IS NOT NULL)
        ]) AS figure
    FROM tuning_runs
    WHERE is_best
    GROUP BY method, model
), wanted AS (
    SELECT measure, unnest(['grid_search', 'random_search', 'halving_grid_search', 'halving_random_search']) AS method
    FROM (SELECT unnest(['test_f1_macro', 'fit_time_seconds', 'n_candidates_total']) AS measure)
)
SELECT
    measure,
    method,
    max(figure) FILTER (model = 'linear_svc') AS linear_svc,
    max(figure) FILTER (model = 'logistic_regression') AS logistic_regression,
    max(figure) FILTER (model = 'multinomial_nb') AS multinomial_nb
FROM wanted
LEFT JOIN cells USING (measure, method)
GROUP BY measure, method
