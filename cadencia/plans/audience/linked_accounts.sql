WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id, device_id FROM app_events WHERE user_id NOT IN ('', 'Desconocido')
),
reachable(user_id, other) AS (
    SELECT user_id, user_id FROM logins
    UNION
    SELECT reachable.user_id, there.user_id
    FROM reachable
    JOIN logins AS here ON here.user_id = reachable.other
    JOIN logins AS there ON there.device_id = here.device_id
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
