WITH active AS (
    SELECT DISTINCT user_id, event_date
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
),
starts AS (SELECT * FROM active EXCEPT SELECT user_id, event_date + 1 FROM active),
ends AS (SELECT * FROM active EXCEPT SELECT user_id, event_date - 1 FROM active),
runs AS (
    SELECT starts.user_id, starts.event_date AS first_day, min(ends.event_date) AS last_day,
           (last_day - starts.event_date + 1)::INT AS length
    FROM starts JOIN ends ON ends.user_id = starts.user_id AND ends.event_date >= starts.event_date
    GROUP BY starts.user_id, starts.event_date
)
SELECT user_id, count(*)::INT AS streaks, max(length) AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       coalesce(max(length) FILTER (last_day = (SELECT max(event_date) FROM active)), 0)
           AS current_days
FROM runs
GROUP BY user_id
