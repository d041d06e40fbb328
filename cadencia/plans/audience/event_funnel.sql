WITH opens AS (
    SELECT user_id, event_name, event_ts, event_ts::DATE AS funnel_date,
           min(event_ts) FILTER (event_name = 'APP_OPEN')
               OVER (PARTITION BY user_id, funnel_date) AS first_open
    FROM app_events
    WHERE user_id <> 'Desconocido' AND event_ts IS NOT NULL
),
clicks AS (
    SELECT *, min(event_ts) FILTER (event_name = 'CLICK' AND event_ts >= first_open)
                  OVER (PARTITION BY user_id, funnel_date) AS first_click
    FROM opens
    WHERE first_open IS NOT NULL
)
SELECT funnel_date, count(DISTINCT user_id) AS opened,
       count(DISTINCT user_id) FILTER (first_click IS NOT NULL) AS clicked,
       count(DISTINCT user_id) FILTER (event_name = 'VIDEO_WATCHED' AND event_ts >= first_click)
           AS watched
FROM clicks
GROUP BY funnel_date
