WITH measured AS (
    SELECT coalesce(video_name, 'Desconocido') AS video_name,
           event_date >= DATE '2025-02-15' AS launched, 100 * video_watched_percentage AS pct
    FROM plays
    WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND NOT isnan(pct)
),
titles AS (
    SELECT video_name, count(*) FILTER (NOT launched) AS baseline_plays,
           avg(pct) FILTER (NOT launched) AS baseline_pct,
           count(*) FILTER (launched) AS current_plays, avg(pct) FILTER (launched) AS current_pct,
           baseline_plays / nullif(sum(baseline_plays) OVER (), 0) AS b,
           current_plays / nullif(sum(current_plays) OVER (), 0) AS c
    FROM measured
    GROUP BY video_name
)
SELECT * EXCLUDE (b, c),
       (c - b) * (coalesce(baseline_pct, current_pct)
                  - (SELECT avg(pct) FROM measured WHERE NOT launched)) AS mix_points,
       if(b IS NULL, NULL, c * coalesce(current_pct - baseline_pct, 0)) AS rate_points
FROM titles
