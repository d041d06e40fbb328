WITH viewers AS (
    SELECT count(*) AS plays,
           count(event_date) / nullif(count(DISTINCT date_trunc('week', event_date)), 0) AS weekly,
           min(event_date) AS first_date, max(event_date) AS last_date,
           max(watched) AS best, sum(watched) AS watched_sum, count(watched) AS watched_count,
           sum(rating) AS rating_sum, count(rating) AS rating_count
    FROM (
        SELECT *, if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched,
                  if(isnan(video_rating), NULL, video_rating) AS rating
        FROM plays
    )
    WHERE user_id <> 'Desconocido'
    GROUP BY user_id
)
SELECT CASE WHEN weekly < 3 THEN 'Baja' WHEN weekly < 6 THEN 'Media' ELSE 'Alta' END AS activity_level,
       min(first_date) AS first_date, max(last_date) AS last_date,
       count(*) AS unique_users, sum(plays)::BIGINT AS events,
       avg(plays) AS mean_plays, quantile_cont(plays, 0.9) AS p90_plays,
       sum(watched_sum) / sum(watched_count) AS mean_watched,
       sum(rating_sum) / sum(rating_count) AS mean_rating,
       count(*) FILTER (best >= 0.9) / count(*) AS reach_90,
       count(*) FILTER (best >= 0.8) / count(*) AS reach_80,
       count(*) FILTER (best >= 0.5) / count(*) AS reach_50
FROM viewers
WHERE weekly IS NOT NULL
GROUP BY 1
