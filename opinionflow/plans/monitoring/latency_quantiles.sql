-- uses: windowed_events
WITH buckets AS (
    SELECT
        app_id,
        window_end,
        bound,
        count(*) AS observations,
        count(*) FILTER (llm_seconds <= bound) AS through,
        lag(bound, 1, 0) OVER by_bound AS lower_bound,
        lag(count(*) FILTER (llm_seconds <= bound), 1, 0) OVER by_bound AS before
    FROM (
        SELECT *, unnest([0.1, 0.3, 0.5, 1, 2, 5, 10, 20, 30, 60]::DOUBLE[]) AS bound
        FROM windowed_events
        WHERE metric = 'llm_seconds' AND isfinite(llm_seconds)
    )
    GROUP BY app_id, window_end, bound
    WINDOW by_bound AS (PARTITION BY app_id, window_end ORDER BY bound)
), estimates AS (
    SELECT
        *,
        through >= q * observations AS reached,
        lower_bound + (bound - lower_bound) * (q * observations - before) / (through - before) AS estimate
    FROM (SELECT *, unnest([0.5, 0.95]) AS q FROM buckets)
)
SELECT
    app_id,
    window_end,
    observations,
    coalesce(arg_min(estimate, bound) FILTER (reached AND q = 0.5), 60) AS p50,
    coalesce(arg_min(estimate, bound) FILTER (reached AND q = 0.95), 60) AS p95
FROM estimates
GROUP BY ALL
