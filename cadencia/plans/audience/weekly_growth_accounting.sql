WITH weekly AS (
    SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week_start
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
),
judged AS (
    SELECT week_start, week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new,
           EXISTS (SELECT 1 FROM weekly AS earlier
                   WHERE earlier.user_id = weekly.user_id
                     AND earlier.week_start = weekly.week_start - 7) AS is_retained
    FROM weekly
)
SELECT week_start, count(*) AS active_viewers, count(*) FILTER (is_new) AS new_viewers,
       count(*) FILTER (is_retained) AS retained_viewers,
       count(*) FILTER (NOT is_new AND NOT is_retained) AS returned_viewers,
       (SELECT count(*) FROM weekly WHERE weekly.week_start = judged.week_start - 7)
           - retained_viewers AS lost_viewers
FROM judged
GROUP BY week_start
