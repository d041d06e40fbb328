SELECT DISTINCT impression_id, event_id, event_ts, shown_at, user_id, video_name
FROM recommendations JOIN plays USING (user_id, video_name)
WHERE clicked AND user_id <> 'Desconocido'
  AND event_ts BETWEEN shown_at AND shown_at + INTERVAL 30 MINUTE
