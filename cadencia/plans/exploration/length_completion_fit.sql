WITH points AS (
    SELECT coalesce(class_intensity, 'Desconocido') AS g, video_length_min AS x,
           video_watched_percentage AS y
    FROM plays
    WHERE isfinite(x) AND isfinite(y)
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY g ORDER BY x) + count(*) OVER (PARTITION BY g, x) / 2
               AS x_rank,
           rank() OVER (PARTITION BY g ORDER BY y) + count(*) OVER (PARTITION BY g, y) / 2
               AS y_rank,
           min(x) OVER whole < max(x) OVER whole AND min(y) OVER whole < max(y) OVER whole AS varies
    FROM points
    WINDOW whole AS (PARTITION BY g)
)
SELECT g AS class_intensity, count(*) AS plays,
       corr(y, x) FILTER (varies) AS pearson, corr(y_rank, x_rank) FILTER (varies) AS spearman,
       regr_slope(y, x) FILTER (varies) AS slope, regr_intercept(y, x) FILTER (varies) AS intercept
FROM ranked
GROUP BY g
