WITH changes AS (
    SELECT user_id, event_date, max(user_class_per_week_goal) AS goal
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
        AND NOT isnan(user_class_per_week_goal)
    GROUP BY user_id, event_date
    QUALIFY goal IS DISTINCT FROM lag(goal) OVER (PARTITION BY user_id ORDER BY event_date)
)
SELECT user_id, (row_number() OVER by_date)::INT AS version_no, goal, event_date AS valid_from,
       lead(event_date) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY user_id ORDER BY event_date)
