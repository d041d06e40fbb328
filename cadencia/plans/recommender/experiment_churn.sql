WITH accounts AS (
    SELECT user_id, first(model_version ORDER BY assigned_at, assignment_id) AS model_version,
           count(DISTINCT model_version) > 1 AS reassigned
    FROM model_assignments
    WHERE user_id <> 'Desconocido' AND model_version IS NOT NULL
      AND user_id IN (SELECT user_id FROM plays
                      WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-02-14')
    GROUP BY user_id
),
stayed AS (
    SELECT DISTINCT user_id, true AS stayed
    FROM plays
    WHERE event_date BETWEEN DATE '2025-02-15' AND DATE '2025-03-31'
),
arms AS (
    SELECT model_version, count(*) AS viewers, count(*) FILTER (reassigned) AS reassigned,
           100 * count(*) FILTER (stayed IS NULL) / count(*) AS churn_pct
    FROM accounts LEFT JOIN stayed USING (user_id)
    GROUP BY model_version
)
SELECT a.*, a.churn_pct - c.churn_pct AS effect_points,
       sqrt(a.churn_pct * (100 - a.churn_pct) / a.viewers
            + c.churn_pct * (100 - c.churn_pct) / c.viewers) AS effect_error
FROM arms a
LEFT JOIN arms c ON c.model_version = 'popular_v0' AND a.model_version <> c.model_version
