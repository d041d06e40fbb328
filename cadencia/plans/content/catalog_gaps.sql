WITH counted AS (
    SELECT video_name, coalesce(u, 0) AS uploads, coalesce(p, 0) AS plays,
           coalesce(i, 0) AS impressions
    FROM (SELECT video_name, count(*) AS u FROM video_catalog GROUP BY 1)
    FULL JOIN (SELECT video_name, count(*) AS p FROM plays GROUP BY 1) USING (video_name)
    FULL JOIN (SELECT video_name, count(*) AS i FROM recommendations GROUP BY 1) USING (video_name)
    WHERE video_name IS NOT NULL
)
SELECT *, CASE WHEN uploads = 0 THEN 'not_in_catalog' WHEN impressions = 0 THEN 'never_recommended'
               WHEN plays = 0 THEN 'never_played' ELSE 'ok' END AS status
FROM counted
