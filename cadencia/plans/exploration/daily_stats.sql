SELECT event_date, count(DISTINCT coalesce(user_id, 'Desconocido')) AS total_usuarios,
       count(*) AS total_reproducciones,
       avg(video_watched_percentage) FILTER (NOT isnan(video_watched_percentage))
           AS avg_watched_percentage
FROM plays
WHERE event_date IS NOT NULL
GROUP BY event_date
