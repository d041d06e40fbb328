WITH shifted AS (
    SELECT coalesce(user_country, 'Desconocido') AS user_country, user_id,
           event_ts + to_minutes(utc_offset_min) AS clock
    FROM plays
)
SELECT user_country, dayname(clock) AS day_of_week, hour(clock)::INT AS local_hour,
       count(*) AS plays, count(DISTINCT nullif(user_id, 'Desconocido')) AS viewers
FROM shifted
WHERE clock IS NOT NULL
GROUP BY ALL
