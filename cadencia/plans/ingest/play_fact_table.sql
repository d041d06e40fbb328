WITH revised AS (
    SELECT *, if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS fraction
    FROM play_revisions
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
exported AS (
    SELECT *, if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS fraction
    FROM plays ANTI JOIN revised USING (event_id)
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at DESC, fraction DESC NULLS LAST,
                 event_date DESC NULLS LAST, user_id DESC NULLS LAST,
                 video_name DESC NULLS LAST) = 1
),
tracked AS (
    FROM app_events ANTI JOIN revised USING (event_id) ANTI JOIN plays USING (event_id)
    WHERE event_name = 'VIDEO_WATCHED'
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at DESC, event_date DESC NULLS LAST, user_id DESC NULLS LAST,
                 video_name DESC NULLS LAST) = 1
),
stated AS (
    SELECT event_id, 'revision' AS source, event_date, user_id, video_name,
           fraction AS video_watched_percentage
    FROM revised WHERE change_type = 'upsert'
    UNION ALL
    SELECT event_id, 'export', event_date, user_id, video_name, fraction
    FROM exported
    UNION ALL
    SELECT event_id, 'tracker', event_date, user_id, video_name, NULL FROM tracked
)
SELECT s.*, c.video_id,
       if(isnan(video_length_min), NULL, video_length_min) * video_watched_percentage
           AS watched_minutes
FROM stated s
LEFT JOIN video_catalog c ON c.video_name = s.video_name AND c.published_on <= s.event_date
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY published_on DESC, video_id DESC) = 1
