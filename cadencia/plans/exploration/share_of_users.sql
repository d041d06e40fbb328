WITH clean AS (
    SELECT coalesce(class_intensity, 'Desconocido') AS class_intensity,
           nullif(user_id, 'Desconocido') AS viewer
    FROM plays
)
SELECT class_intensity, count(DISTINCT viewer) AS viewers,
       100 * viewers / (SELECT nullif(count(DISTINCT viewer), 0) FROM clean) AS share_pct
FROM clean
GROUP BY class_intensity
