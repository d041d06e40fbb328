WITH clean AS (
    SELECT *, if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched
    FROM plays
)
SELECT event_id, coalesce(event_date, event_ts::DATE) AS play_date,
       dayname(play_date) AS day_of_week,
       CASE WHEN watched < 0 THEN NULL WHEN watched < 0.25 THEN '0 - 25%'
            WHEN watched < 0.5 THEN '25 - 50%' WHEN watched < 0.75 THEN '50 - 75%'
            WHEN watched < 1 THEN '75 - 100%' END AS completion_bucket,
       if(isnan(video_length_min), NULL, video_length_min) * watched AS actual_watched_video_min,
       CASE WHEN user_age >= 50 THEN '50+ Años' WHEN user_age >= 35 THEN '35-49 Años'
            WHEN user_age >= 25 THEN '25-34 Años' WHEN user_age >= 18 THEN '18-24 Años'
       END AS age_band
FROM clean
