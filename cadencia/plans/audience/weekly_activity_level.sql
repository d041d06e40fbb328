SELECT user_id, count(*) AS plays, count(DISTINCT date_trunc('week', event_date)) AS active_weeks,
       count(*) / active_weeks AS classes_per_week,
       CASE WHEN classes_per_week < 3 THEN 'Baja' WHEN classes_per_week < 6 THEN 'Media'
            ELSE 'Alta' END AS activity_level
FROM plays
WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
GROUP BY user_id
