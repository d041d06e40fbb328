WITH placed AS (
    SELECT video_name, clicked,
           avg(coalesce(clicked, false)::INT) OVER (PARTITION BY model_version, slot) AS usual_ctr
    FROM (SELECT DISTINCT * FROM recommendations)
    WHERE video_name IS NOT NULL
)
SELECT video_name, count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
       sum(usual_ctr) AS expected_clicks, (clicks + 10) / (expected_clicks + 10) AS appeal
FROM placed
GROUP BY video_name
