SELECT
    event_id,
    session_id,
    topic_no,
    row_number() OVER (PARTITION BY session_id, topic_no ORDER BY event_time, event_id)::INT AS turn_no,
    llm_seconds
FROM (
    SELECT
        *,
        1 + count(*) FILTER (event_type = 'reset') OVER (PARTITION BY session_id ORDER BY event_time, event_id)::INT
            AS topic_no
    FROM (SELECT DISTINCT * FROM chat_events)
)
WHERE event_type = 'message' AND NOT isnan(llm_seconds)
