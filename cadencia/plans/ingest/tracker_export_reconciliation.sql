WITH exported AS (SELECT event_id, count(*) AS n, min(video_name) AS title FROM plays GROUP BY 1),
tracked AS (
    SELECT event_id, count(*) AS n, min(video_name) AS title
    FROM app_events
    WHERE event_name = 'VIDEO_WATCHED'
    GROUP BY 1
)
SELECT event_id,
       CASE WHEN exported.n IS NULL THEN 'missing_in_export'
            WHEN tracked.n IS NULL THEN 'missing_in_tracker'
            WHEN exported.title <> tracked.title THEN 'title_differs' END AS problem,
       coalesce(exported.n, 0) AS export_rows, coalesce(tracked.n, 0) AS tracker_rows
FROM exported FULL JOIN tracked USING (event_id)
WHERE problem IS NOT NULL
