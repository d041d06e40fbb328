WITH spread AS (
    SELECT impression_id, clicked, coalesce(model_version, 'Desconocido') AS model_version,
           time_bucket(INTERVAL 6 HOUR, shown_at) - to_hours(unnest([0, 6, 12, 18])) AS span_start
    FROM recommendations
    WHERE shown_at IS NOT NULL
)
SELECT span_start, model_version, count(DISTINCT impression_id) AS impressions,
       count(DISTINCT impression_id) FILTER (clicked) AS clicks, clicks / impressions AS ctr,
       ctr < 0.15 AS below_target
FROM spread
GROUP BY span_start, model_version
