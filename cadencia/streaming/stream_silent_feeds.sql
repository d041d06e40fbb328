WITH moments AS (
    SELECT DISTINCT coalesce(event_name, 'Desconocido') AS event_name, event_ts
    FROM app_events WHERE event_ts IS NOT NULL
), pauses AS (
    SELECT event_name, event_ts AS silent_from,
           lead(event_ts) OVER (PARTITION BY event_name ORDER BY event_ts) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(event_ts) OVER ())) - epoch_us(event_ts) AS micros
    FROM moments
)
SELECT event_name, silent_from, resumed_at, micros / 3600e6 AS silent_hours
FROM pauses
WHERE micros > 24 * 3600e6
