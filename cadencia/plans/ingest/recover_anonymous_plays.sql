WITH placed AS (
    FROM app_events WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
), sightings AS (
    SELECT device_id, event_ts, list(DISTINCT user_id) AS viewers
    FROM placed WHERE user_id NOT IN ('', 'Desconocido') GROUP BY ALL
), moments AS (
    SELECT event_id, device_id, event_ts FROM placed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts, device_id) = 1
), around AS (
    SELECT event_id, list_distinct(list_concat(b.viewers, a.viewers)) AS viewers
    FROM moments m
    ASOF LEFT JOIN sightings b ON m.device_id = b.device_id AND m.event_ts >= b.event_ts
    ASOF LEFT JOIN sightings a ON m.device_id = a.device_id AND m.event_ts < a.event_ts
)
SELECT event_id,
       CASE WHEN p.user_id NOT IN ('', 'Desconocido') THEN p.user_id
            WHEN len(viewers) = 1 THEN viewers[1] END AS user_id,
       CASE WHEN p.user_id NOT IN ('', 'Desconocido') THEN 'logged'
            WHEN len(viewers) = 1 THEN 'recovered'
            WHEN len(viewers) > 1 THEN 'ambiguous'
            ELSE 'unknown' END AS status
FROM plays p LEFT JOIN around USING (event_id)
