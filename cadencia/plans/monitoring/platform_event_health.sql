WITH parsed AS (
    SELECT *, CASE WHEN json_valid(event_props) THEN event_props END AS props FROM app_events
)
SELECT CASE json_type(props, '$.platform') WHEN 'VARCHAR' THEN props ->> '$.platform'
            ELSE 'Desconocido' END AS platform,
       CASE json_type(props, '$.app.version') WHEN 'VARCHAR' THEN props ->> '$.app.version'
            ELSE 'Desconocido' END AS app_version,
       count(*) AS events, count(DISTINCT device_id) AS devices,
       count(*) FILTER (event_name = 'PLAYBACK_ERROR') AS errors, errors / count(*) AS error_rate
FROM parsed
GROUP BY platform, app_version
