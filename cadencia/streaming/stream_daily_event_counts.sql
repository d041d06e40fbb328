SELECT event_ts::DATE AS event_day, coalesce(event_name, 'Desconocido') AS event_name,
       count(DISTINCT event_id) AS events
FROM app_events
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
