-- uses: windowed_events
SELECT app_id, window_end, metric, layer, outcome, kind, count(*) AS event_count, count(*) / 5 AS per_minute
FROM windowed_events
WHERE metric IN ('cache_events', 'errors')
GROUP BY ALL
