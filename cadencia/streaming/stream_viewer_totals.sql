WITH clean AS (
    SELECT *, if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched,
           event_ts IS NOT NULL AND video_name IS NOT NULL AS placed
    FROM plays
    WHERE user_id <> 'Desconocido'
)
SELECT user_id, count(*) AS plays, count(*) FILTER (watched >= 0.9) AS completed_plays,
       coalesce(sum(if(isnan(video_length_min), NULL, video_length_min) * watched), 0)
           AS watched_minutes,
       max(event_ts) FILTER (placed) AS last_played_at,
       last(video_name ORDER BY event_ts, video_name) FILTER (placed) AS last_video
FROM clean
GROUP BY user_id
