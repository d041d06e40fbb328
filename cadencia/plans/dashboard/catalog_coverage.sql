WITH daily AS (
    SELECT event_date,
           count(DISTINCT video_name) FILTER (video_name IN (SELECT video_name FROM video_catalog))
               AS recommended_videos,
           (SELECT count(DISTINCT video_name) FROM video_catalog) AS catalog_videos
    FROM recommendations
    WHERE event_date IS NOT NULL
    GROUP BY event_date
)
SELECT *, recommended_videos / nullif(catalog_videos, 0) AS coverage FROM daily
