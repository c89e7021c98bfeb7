-- uses: tuning_runs
WITH best AS (
    SELECT run_id, model, method, test_f1_macro, fit_time_seconds, n_candidates_total
    FROM tuning_runs
    WHERE is_best AND model IS NOT NULL AND method IS NOT NULL AND test_f1_macro + fit_time_seconds IS NOT NULL
), gains AS (
    SELECT *, test_f1_macro - (
        SELECT max(other.test_f1_macro) FROM best other
        WHERE other.model = own.model
            AND (other.fit_time_seconds, -other.test_f1_macro, other.run_id)
                < (own.fit_time_seconds, -own.test_f1_macro, own.run_id)
    ) AS f1_gain
    FROM best own
)
SELECT *, coalesce(f1_gain > 0, true) AS is_efficient FROM gains
