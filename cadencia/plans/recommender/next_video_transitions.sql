WITH starts AS (
    SELECT DISTINCT user_id, event_ts, event_id, video_name
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_ts IS NOT NULL AND video_name IS NOT NULL
),
steps AS (
    SELECT video_name, lead(video_name) OVER in_order AS next_video
    FROM starts
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, event_id, video_name)
    QUALIFY next_video <> video_name
        AND lead(event_ts) OVER in_order <= event_ts + INTERVAL 90 MINUTE
)
SELECT video_name,
       row_number() OVER (PARTITION BY video_name ORDER BY count(*) DESC, next_video)::INT AS place,
       next_video, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY video_name) AS probability
FROM steps
GROUP BY video_name, next_video
QUALIFY place <= 5
