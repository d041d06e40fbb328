SELECT user_id, date_trunc('week', event_date)::DATE AS week_start,
       count(DISTINCT event_id) AS classes,
       max(user_class_per_week_goal) FILTER (NOT isnan(user_class_per_week_goal)) AS goal,
       classes >= goal AS goal_met
FROM plays
WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
GROUP BY user_id, week_start
