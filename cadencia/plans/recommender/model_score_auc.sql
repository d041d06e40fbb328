WITH ranked AS (
    SELECT model_version, clicked,
           rank() OVER (PARTITION BY model_version ORDER BY model_score)
               + (count(*) OVER (PARTITION BY model_version, model_score) - 1) / 2 AS mean_rank
    FROM (SELECT DISTINCT * FROM recommendations)
    WHERE model_version IS NOT NULL AND NOT isnan(model_score)
)
SELECT model_version, count(*) FILTER (clicked) AS clicks, count(*) - clicks AS non_clicks,
       (sum(mean_rank) FILTER (clicked) - clicks * (clicks + 1) / 2)
           / nullif(clicks * non_clicks, 0) AS auc
FROM ranked
GROUP BY model_version
