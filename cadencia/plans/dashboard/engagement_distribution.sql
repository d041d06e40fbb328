WITH classed AS (
    SELECT user_id, if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched,
           CASE WHEN event_date < DATE '2025-02-15' THEN 'baseline' ELSE 'current' END AS phase,
           CASE WHEN watched = 0 THEN 1 WHEN watched <= 0.5 THEN 2 WHEN watched < 1 THEN 3
                ELSE 4 END AS bucket_no
    FROM plays
    WHERE watched >= 0 AND event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
),
cells AS (
    SELECT unnest(['baseline', 'current']) AS phase, *
    FROM (VALUES ('Abandono (0%)', 1), ('Bajo (1-50%)', 2), ('Medio (51-99%)', 3),
                 ('Completo (100%)', 4)) AS buckets(engagement_bucket, bucket_no)
)
SELECT phase, engagement_bucket, bucket_no, count(watched) AS plays,
       count(DISTINCT user_id) AS viewers
FROM cells LEFT JOIN classed USING (phase, bucket_no)
GROUP BY ALL
