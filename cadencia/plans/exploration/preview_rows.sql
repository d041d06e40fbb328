WITH first_ten AS (
    SELECT *, row_number() OVER (
        ORDER BY received_at, event_id, event_date NULLS LAST, user_id NULLS LAST,
                 user_country NULLS LAST, video_name NULLS LAST)::INT AS place
    FROM plays
    QUALIFY place <= 10
)
SELECT 'raw' AS stage, place, event_id, event_date, user_id, user_country, video_name
FROM first_ten
UNION ALL
SELECT 'clean', place, event_id, event_date, coalesce(user_id, 'Desconocido'),
       coalesce(user_country, 'Desconocido'), coalesce(video_name, 'Desconocido')
FROM first_ten
