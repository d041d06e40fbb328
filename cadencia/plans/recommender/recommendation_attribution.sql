SELECT impression_id, r.user_id, r.video_name, event_id AS play_event_id, event_ts AS played_at
FROM recommendations AS r
LEFT JOIN plays AS p ON p.user_id = r.user_id AND p.video_name = r.video_name
    AND event_ts BETWEEN shown_at AND shown_at + INTERVAL 30 MINUTE
WHERE clicked AND shown_at IS NOT NULL AND r.video_name IS NOT NULL AND r.user_id <> 'Desconocido'
QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY event_ts, event_id) = 1
