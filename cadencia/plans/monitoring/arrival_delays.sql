WITH feeds AS (
    SELECT 'plays' AS feed, event_date, received_at FROM plays
    UNION ALL SELECT 'app_events', event_date, received_at FROM app_events
    UNION ALL SELECT 'recommendations', event_date, received_at FROM recommendations
)
SELECT DISTINCT feed, (received_at::DATE - event_date)::INT AS delay_days,
       count(*) OVER (PARTITION BY feed, delay_days) AS arrivals,
       cume_dist() OVER (PARTITION BY feed ORDER BY delay_days) AS arrived_share
FROM feeds
WHERE event_date IS NOT NULL
