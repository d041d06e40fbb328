WITH seen AS (
    SELECT user_id, video_name, count(*) OVER (PARTITION BY video_name) AS audience
    FROM plays
    WHERE user_id <> 'Desconocido' AND video_name IS NOT NULL
    GROUP BY user_id, video_name
),
pairs AS (
    SELECT one.video_name, other.video_name AS similar_video, count(*) AS shared_viewers,
           count(*) / sqrt(max(one.audience) * max(other.audience)) AS similarity
    FROM seen AS one JOIN seen AS other USING (user_id)
    WHERE one.video_name <> other.video_name
    GROUP BY one.video_name, other.video_name
    HAVING count(*) >= 2
)
SELECT video_name,
       row_number() OVER (
           PARTITION BY video_name ORDER BY round(similarity, 9) DESC, similar_video)::INT AS place,
       similar_video, shared_viewers, similarity
FROM pairs
QUALIFY place <= 10
