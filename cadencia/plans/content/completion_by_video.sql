WITH clean AS (
    SELECT video_name, nullif(user_id, 'Desconocido') AS viewer,
           CASE WHEN NOT isnan(video_watched_percentage)
                     AND video_watched_percentage BETWEEN 0 AND 1
                THEN least(floor(video_watched_percentage * 4), 3) + 1 END AS reached,
           unnest([1, 2, 3, 4]) AS bucket
    FROM plays
    WHERE video_name IS NOT NULL
)
SELECT video_name, ['0 - 25%', '25 - 50%', '50 - 75%', '75 - 100%'][bucket] AS completion_bucket,
       count(*) FILTER (reached = bucket) AS plays,
       count(DISTINCT viewer) FILTER (reached = bucket) AS viewers,
       100 * viewers / nullif(count(DISTINCT viewer), 0) AS viewer_share_pct
FROM clean
GROUP BY video_name, bucket
