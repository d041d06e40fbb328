WITH clean AS (
    SELECT coalesce(user_id, 'Desconocido') AS viewer,
           video_watched_percentage AS watched
    FROM plays
)
SELECT completion_bucket, bucket_no, count(viewer) AS total_eventos,
       count(DISTINCT viewer) AS usuarios_unicos,
       round_even(
           usuarios_unicos / (SELECT nullif(count(DISTINCT viewer), 0) FROM clean) * 100 * 10, 0
       ) / 10 AS porc_participacion_usuarios
FROM (VALUES ('0 - 25%', 1), ('25 - 50%', 2), ('50 - 75%', 3), ('75 - 100%', 4))
     AS buckets(completion_bucket, bucket_no)
LEFT JOIN clean ON watched >= (bucket_no - 1) / 4 AND watched < bucket_no / 4
GROUP BY completion_bucket, bucket_no
