WITH compared AS (
    SELECT event_date >= DATE '2025-02-15' AS launched,
           if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched
    FROM plays
    WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
)
SELECT count(watched) FILTER (NOT launched) AS baseline_plays,
       count(watched) FILTER (launched) AS current_plays,
       100 * avg(watched) FILTER (NOT launched) AS baseline_pct,
       100 * avg(watched) FILTER (launched) AS current_pct,
       current_pct - baseline_pct AS delta_points
FROM compared
