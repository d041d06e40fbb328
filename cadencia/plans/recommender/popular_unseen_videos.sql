WITH known AS (SELECT DISTINCT user_id, video_name FROM plays WHERE user_id <> 'Desconocido'),
chart AS (
    SELECT video_name, count(*) AS audience,
           row_number() OVER (ORDER BY count(*) DESC, video_name) AS position
    FROM known
    WHERE video_name IS NOT NULL
    GROUP BY video_name
),
histories AS (SELECT user_id, list(video_name) AS played FROM known GROUP BY user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position)::INT AS place,
       video_name, audience
FROM histories JOIN chart ON position <= len(played) + 5
WHERE NOT list_contains(played, video_name)
QUALIFY place <= 5
