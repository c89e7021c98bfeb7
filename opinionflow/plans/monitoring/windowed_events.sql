-- Every event once for each of the five windows that hold it.
SELECT
    * REPLACE (
        if(metric = 'cache_events', coalesce(layer, ''), '') AS layer,
        if(metric = 'cache_events', coalesce(outcome, ''), '') AS outcome,
        if(metric = 'errors', coalesce(kind, ''), '') AS kind
    ),
    to_timestamp((floor(epoch(event_time) / 60) + unnest(range(1, 6))) * 60) AS window_end,
    received_at <= event_time + INTERVAL 10 MINUTES AS in_time
FROM (SELECT DISTINCT * FROM metric_events)
