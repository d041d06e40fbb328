WITH active AS (
    SELECT DISTINCT user_id, event_date AS played_on
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (played_on = event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (played_on > event_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d, active_1d / active_30d AS stickiness
FROM (SELECT DISTINCT played_on AS event_date FROM active)
JOIN active ON played_on BETWEEN event_date - 29 AND event_date
GROUP BY event_date
