-- uses: windowed_events
WITH breaches AS (
    SELECT
        app_id,
        window_end,
        count(*) / 300 AS rate,
        epoch(window_end) / 60 - row_number() OVER (PARTITION BY app_id ORDER BY window_end) AS run
    FROM windowed_events
    WHERE metric = 'errors'
    GROUP BY app_id, window_end
    HAVING count(*) >= 16
)
SELECT
    app_id,
    min(window_end) AS pending_at,
    CASE WHEN count(*) >= 3 THEN min(window_end) + INTERVAL 2 MINUTES END AS fired_at,
    max(window_end) + INTERVAL 1 MINUTE AS resolved_at,
    max(rate) AS peak_rate
FROM breaches
GROUP BY app_id, run
