WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                                  + INTERVAL 90 MINUTE, true) AS opens,
           video_length_min * video_watched_percentage AS spent
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
    FROM marked
)
SELECT user_id, session_no, min(event_ts) AS started_at, max(event_ts) AS last_play_at,
       count(*) AS plays,
       coalesce(sum(spent) FILTER (NOT isnan(spent)), 0) AS watched_minutes
FROM numbered
GROUP BY user_id, session_no
