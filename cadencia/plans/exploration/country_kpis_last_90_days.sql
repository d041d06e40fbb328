WITH recent AS (
    SELECT coalesce(user_country, 'Desconocido') AS user_country,
           nullif(user_id, 'Desconocido') AS viewer,
           if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched
    FROM plays
    WHERE event_date >= (SELECT max(event_date) - 89 FROM plays)
),
busiest AS (
    SELECT user_country, quantile_cont(n, 0.9) AS p90
    FROM (
        SELECT user_country, viewer, count(*) AS n FROM recent WHERE viewer IS NOT NULL GROUP BY ALL
    )
    GROUP BY user_country
)
SELECT user_country, count(*) AS plays, count(DISTINCT viewer) AS viewers,
       avg(watched) AS mean_watched,
       100 * viewers / (SELECT nullif(count(DISTINCT viewer), 0) FROM recent) AS viewer_share_pct,
       max(p90) AS p90_plays,
       count(DISTINCT viewer) FILTER (watched >= 0.8) / nullif(viewers, 0) AS reach_80
FROM recent LEFT JOIN busiest USING (user_country)
GROUP BY user_country
