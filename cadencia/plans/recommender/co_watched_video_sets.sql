WITH RECURSIVE seen AS (
    SELECT DISTINCT user_id, video_name
    FROM plays
    WHERE user_id <> 'Desconocido' AND video_name IS NOT NULL
),
everyone AS (SELECT count(DISTINCT user_id) AS n FROM seen),
frequent(titles, audience) AS (
    SELECT [video_name], list(user_id) FROM seen GROUP BY video_name
    UNION ALL
    SELECT list_append(titles, video_name), list(user_id)
    FROM (SELECT titles, unnest(audience) AS user_id FROM frequent) JOIN seen USING (user_id)
    WHERE video_name > titles[-1]
    GROUP BY titles, video_name
    HAVING count(*) >= 5 AND 100 * count(*) >= (SELECT n FROM everyone)
)
SELECT titles, len(titles)::INT AS set_size, len(audience) AS viewers,
       viewers / (SELECT n FROM everyone) AS support
FROM frequent
WHERE set_size >= 2
