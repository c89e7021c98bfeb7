WITH events AS (
    SELECT DISTINCT * FROM metric_events
), timings AS (
    SELECT app_id, llm_seconds FROM events WHERE metric = 'llm_seconds' AND isfinite(llm_seconds)
)
SELECT
    app_id,
    'cache_events_total' AS series,
    coalesce(layer, '') || '/' || coalesce(outcome, '') AS labels,
    count(*)::DOUBLE AS total
FROM events
WHERE metric = 'cache_events'
GROUP BY ALL
UNION ALL SELECT app_id, 'errors_total', coalesce(kind, ''), count(*) FROM events WHERE metric = 'errors' GROUP BY ALL
UNION ALL SELECT app_id, 'llm_seconds_count', '', count(*) FROM timings GROUP BY ALL
UNION ALL SELECT app_id, 'llm_seconds_sum', '', sum(llm_seconds) FROM timings GROUP BY ALL
UNION ALL
SELECT app_id, 'llm_seconds_bucket', bound, count(*) FILTER (llm_seconds <= bound::DOUBLE)
FROM (SELECT *, unnest(['0.1', '0.3', '0.5', '1', '2', '5', '10', '20', '30', '60', '+Inf']) AS bound FROM timings)
GROUP BY ALL
