WITH named AS (
    SELECT coalesce(event_name, 'Desconocido') AS event_name, event_date FROM app_events
),
offsets AS (SELECT DISTINCT event_name, unnest(range(-6, 1))::INT AS day_offset FROM named),
grid AS (SELECT *, (SELECT max(event_date) FROM named) + day_offset AS event_date FROM offsets)
SELECT event_date, event_name, day_offset, count(named.event_name) AS events,
       (sum(events) OVER (PARTITION BY event_date))::BIGINT AS day_events
FROM grid LEFT JOIN named USING (event_name, event_date)
WHERE event_date IS NOT NULL
GROUP BY event_date, event_name, day_offset
