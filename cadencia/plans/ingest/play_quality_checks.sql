WITH flags AS (
    SELECT event_date IS NULL AS missing_date, user_id IS NULL AS missing_user,
           video_name IS NULL AS missing_video,
           event_hour NOT BETWEEN 0 AND 23 AS bad_hour,
           if(isnan(video_watched_percentage), NULL, video_watched_percentage) NOT BETWEEN 0 AND 1
               AS bad_fraction,
           if(isnan(video_rating), NULL, video_rating) NOT BETWEEN 0 AND 1 AS bad_rating,
           video_length_min <= 0 AS bad_length,
           video_name IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM video_catalog AS listed WHERE listed.video_name = plays.video_name
           ) AS unlisted_video,
           count(*) OVER (PARTITION BY event_id) > 1 AS repeated_event
    FROM plays
),
failures AS (
    SELECT count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS any_rule FROM flags)
)
SELECT rule_name, failed_rows,
       100 * failed_rows / (SELECT nullif(count(*), 0) FROM plays) AS failed_pct
FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME rule_name VALUE failed_rows)
