WITH shown AS (
    SELECT DISTINCT impression_id, coalesce(clicked, false) AS clicked, shown_at,
           nullif(user_id, 'Desconocido') AS viewer, video_name AS title
    FROM recommendations
    WHERE shown_at IS NOT NULL
),
by_viewer AS (
    SELECT impression_id, count(event_id) AS viewer_plays,
           count(*) FILTER (received_at >= shown_at - INTERVAL 168 HOUR) AS viewer_plays_7d,
           avg(video_watched_percentage) FILTER (video_watched_percentage BETWEEN 0 AND 1)
               AS viewer_mean_watched,
           count(*) FILTER (video_name = title) AS pair_plays
    FROM shown LEFT JOIN plays ON user_id = viewer AND received_at < shown_at
    GROUP BY impression_id
),
by_video AS (
    SELECT impression_id, clicked, count(event_id) AS video_plays,
           count(*) FILTER (received_at >= shown_at - INTERVAL 168 HOUR) AS video_plays_7d,
           avg(video_watched_percentage) FILTER (video_watched_percentage BETWEEN 0 AND 1)
               AS video_mean_watched
    FROM shown LEFT JOIN plays ON video_name = title AND received_at < shown_at
    GROUP BY impression_id, clicked
)
SELECT impression_id, clicked, viewer_plays, viewer_plays_7d, viewer_mean_watched, video_plays,
       video_plays_7d, video_mean_watched, pair_plays
FROM by_viewer JOIN by_video USING (impression_id)
