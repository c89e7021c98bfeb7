-- uses: windowed_events
WITH counts AS (
    SELECT app_id, window_end AS changed_at, count(*) AS errors
    FROM windowed_events
    WHERE metric = 'errors' AND in_time
    GROUP BY ALL
), runs AS (
    SELECT app_id, min(changed_at) AS began, count(*) AS breaches
    FROM (
        SELECT *, epoch(changed_at) / 60 - row_number() OVER (PARTITION BY app_id ORDER BY changed_at) AS run
        FROM counts
        WHERE errors >= 16
    )
    GROUP BY app_id, run
), changes AS (
    SELECT app_id, began AS changed_at, 'ok' AS from_state, 'pending' AS to_state FROM runs
    UNION ALL SELECT app_id, began + INTERVAL 2 MINUTES, 'pending', 'firing' FROM runs WHERE breaches >= 3
    UNION ALL SELECT app_id, began + to_minutes(breaches), if(breaches >= 3, 'firing', 'pending'), 'ok' FROM runs
)
SELECT changes.*, coalesce(errors, 0) AS error_count FROM changes LEFT JOIN counts USING (app_id, changed_at)
