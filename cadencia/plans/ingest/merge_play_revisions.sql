WITH winners AS (
    SELECT *
    FROM play_revisions
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
merged AS (
    SELECT *, false AS revised FROM plays ANTI JOIN winners USING (event_id)
    UNION ALL BY NAME
    SELECT *, true AS revised FROM winners WHERE change_type = 'upsert'
)
SELECT event_id, event_date, user_id, video_name,
       if(isnan(video_watched_percentage), NULL, video_watched_percentage)
           AS video_watched_percentage,
       if(isnan(video_rating), NULL, video_rating) AS video_rating, revised
FROM merged
