WITH labelled AS (
    SELECT coalesce(user_country, 'Desconocido') AS user_country,
           CASE WHEN user_age >= 50 THEN '50+ Años' WHEN user_age >= 35 THEN '35-49 Años'
                WHEN user_age >= 25 THEN '25-34 Años' WHEN user_age >= 18 THEN '18-24 Años'
                ELSE 'Desconocido' END AS age_band,
           coalesce(class_intensity, 'Desconocido') AS class_intensity,
           user_id, video_watched_percentage
    FROM plays
)
SELECT user_country, age_band, class_intensity, count(*) AS plays,
       count(DISTINCT nullif(user_id, 'Desconocido')) AS viewers,
       avg(video_watched_percentage) FILTER (NOT isnan(video_watched_percentage)) AS mean_watched
FROM labelled
GROUP BY CUBE (user_country, age_band, class_intensity)
HAVING count(*) > 0
