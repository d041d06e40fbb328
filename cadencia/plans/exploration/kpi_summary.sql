WITH clean AS (
    SELECT event_date, coalesce(user_id, 'Desconocido') AS viewer,
           if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched,
           if(isnan(video_rating), NULL, video_rating) AS rating
    FROM plays
),
viewers AS (SELECT count(*) AS n FROM clean GROUP BY viewer)
SELECT min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT viewer) AS unique_users, count(*) AS events,
       (SELECT avg(n) FROM viewers) AS mean_plays,
       (SELECT quantile_cont(n, 0.9) FROM viewers) AS p90_plays,
       avg(watched) AS mean_watched, avg(rating) AS mean_rating,
       count(DISTINCT viewer) FILTER (watched >= 0.9) / nullif(unique_users, 0) AS reach_90,
       count(DISTINCT viewer) FILTER (watched >= 0.8) / nullif(unique_users, 0) AS reach_80,
       count(DISTINCT viewer) FILTER (watched >= 0.5) / nullif(unique_users, 0) AS reach_50
FROM clean
