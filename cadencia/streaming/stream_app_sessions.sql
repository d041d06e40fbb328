WITH marked AS (
    SELECT device_id, event_ts, event_name,
           event_ts > lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts)
                      + INTERVAL 30 MINUTE AS opens
    FROM app_events
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS session_no
    FROM marked
)
SELECT device_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
       count(*) FILTER (event_name = 'VIDEO_WATCHED') AS watch_events
FROM numbered
GROUP BY device_id, session_no
