WITH clean AS (
    SELECT coalesce(video_name, 'Desconocido') AS video_name, event_date,
           coalesce(user_id, 'Desconocido') AS viewer,
           if(isnan(video_rating), NULL, video_rating) AS rating,
           if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched,
           if(isnan(video_length_min), NULL, video_length_min) AS length
    FROM plays
)
SELECT video_name, count(*) AS plays, count(DISTINCT viewer) AS viewers, count(rating) AS ratings,
       avg(rating) AS mean_rating, avg(watched) AS mean_watched,
       coalesce(sum(length * watched), 0) AS watched_minutes,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM clean
GROUP BY video_name
