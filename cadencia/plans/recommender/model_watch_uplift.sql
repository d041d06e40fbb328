WITH served AS (
    SELECT user_id, model_version
    FROM recommendations
    WHERE user_id <> 'Desconocido' AND model_version IS NOT NULL
      AND event_date BETWEEN DATE '2025-02-15' AND DATE '2025-03-31'
    GROUP BY user_id, model_version
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, model_version) = 1
),
changes AS (
    SELECT user_id,
           avg(video_watched_percentage) FILTER (event_date >= DATE '2025-02-15')
           - avg(video_watched_percentage) FILTER (event_date < DATE '2025-02-15') AS change
    FROM plays
    WHERE NOT isnan(video_watched_percentage)
      AND event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    GROUP BY user_id
)
SELECT model_version, count(*) AS viewers, 100 * avg(change) AS uplift_points,
       100 * stddev_samp(change) / sqrt(viewers) AS standard_error
FROM served JOIN changes USING (user_id)
WHERE change IS NOT NULL
GROUP BY model_version
