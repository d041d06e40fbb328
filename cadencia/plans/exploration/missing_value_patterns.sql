WITH flags AS (
    SELECT event_date IS NULL AS no_date, event_hour IS NULL AS no_hour,
           user_id IS NULL AS no_user, user_country IS NULL AS no_country,
           video_name IS NULL AS no_video,
           coalesce(isnan(video_length_min), true) AS no_length,
           coalesce(isnan(video_watched_percentage), true) AS no_fraction,
           coalesce(isnan(video_rating), true) AS no_rating,
           coalesce(isnan(user_class_per_week_goal), true) AS no_goal
    FROM plays
),
patterns AS (SELECT *, count(*) AS plays FROM flags GROUP BY ALL)
SELECT *, 100 * plays / sum(plays) OVER () AS share_pct FROM patterns
