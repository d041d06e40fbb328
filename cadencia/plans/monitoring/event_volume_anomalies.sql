WITH named AS (
    SELECT coalesce(event_name, 'Desconocido') AS event_name, event_date FROM app_events
),
grid AS (
    SELECT event_name, DATE '2025-01-01' + unnest(range(90))::INT AS event_date
    FROM (SELECT DISTINCT event_name FROM named)
),
daily AS (
    SELECT event_name, event_date, count(named.event_name) AS events,
           median(events::DOUBLE) OVER (
               PARTITION BY event_name ORDER BY event_date
               ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS expected
    FROM grid LEFT JOIN named USING (event_name, event_date)
    GROUP BY event_name, event_date
)
SELECT *, CASE WHEN events > 2 * expected THEN 'spike' WHEN 2 * events < expected THEN 'drop'
               ELSE 'ok' END AS status
FROM daily
WHERE event_date >= DATE '2025-01-15'
