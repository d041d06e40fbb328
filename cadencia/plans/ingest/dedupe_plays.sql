WITH clean AS (
    SELECT event_id, received_at, event_date, user_id, video_name,
           if(isnan(video_watched_percentage), NULL, video_watched_percentage)
               AS video_watched_percentage
    FROM plays
)
SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries
FROM clean
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC, video_watched_percentage DESC NULLS LAST,
             event_date DESC NULLS LAST, user_id DESC NULLS LAST, video_name DESC NULLS LAST) = 1
