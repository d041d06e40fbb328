WITH weekly AS (
    SELECT user_id, date_trunc('week', event_date)::DATE AS monday
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
),
members AS (
    SELECT user_id, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_viewers
    FROM weekly
    GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, cohort_viewers,
       count(DISTINCT user_id) AS active_viewers, active_viewers / cohort_viewers AS retention
FROM weekly JOIN members USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_viewers
