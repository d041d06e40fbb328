WITH active AS (
    SELECT DISTINCT user_id, (event_date - DATE '2025-01-01') // 30 AS period
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
),
followed AS (
    SELECT active.period, later.user_id IS NULL AS churned
    FROM active
    LEFT JOIN active AS later ON later.user_id = active.user_id AND later.period = active.period + 1
)
SELECT count(*) FILTER (period = 0) AS baseline_viewers,
       count(*) FILTER (period = 0 AND churned) AS baseline_churned,
       count(*) FILTER (period = 1) AS current_viewers,
       count(*) FILTER (period = 1 AND churned) AS current_churned,
       100 * baseline_churned / nullif(baseline_viewers, 0) AS baseline_pct,
       100 * current_churned / nullif(current_viewers, 0) AS current_pct,
       current_pct - baseline_pct AS delta_points
FROM followed
