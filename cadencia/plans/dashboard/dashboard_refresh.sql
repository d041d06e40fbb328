WITH active AS (
    SELECT DISTINCT user_id, (event_date - DATE '2025-01-01') // 30 AS period
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
),
dated AS (
    SELECT 'watched' AS card, event_date, video_watched_percentage AS share
    FROM plays
    WHERE NOT isnan(share)
    UNION ALL
    SELECT 'events', event_date, 1 FROM app_events
    UNION ALL
    SELECT 'ctr', event_date, coalesce(clicked, false)::INT FROM recommendations
    UNION ALL
    SELECT 'coverage', event_date,
           count(DISTINCT video_name) FILTER (video_name IN (SELECT video_name FROM video_catalog))
               / (SELECT nullif(count(DISTINCT video_name), 0) FROM video_catalog)
    FROM recommendations
    GROUP BY event_date
),
observations AS (
    SELECT card, event_date >= DATE '2025-02-15' AS is_current, share
    FROM dated
    WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    UNION ALL
    SELECT 'churn', active.period = 1, (later.user_id IS NULL)::INT
    FROM active
    LEFT JOIN active AS later ON later.user_id = active.user_id AND later.period = active.period + 1
    WHERE active.period < 2
)
SELECT card,
       CASE card WHEN 'events' THEN count(share) FILTER (NOT is_current)
            ELSE 100 * avg(share) FILTER (NOT is_current) END AS baseline_value,
       CASE card WHEN 'events' THEN count(share) FILTER (is_current)
            ELSE 100 * avg(share) FILTER (is_current) END AS current_value,
       CASE card WHEN 'events' THEN 100 * (current_value - baseline_value)
           / nullif(baseline_value, 0)
            ELSE current_value - baseline_value END AS delta
FROM (VALUES ('watched'), ('events'), ('ctr'), ('coverage'), ('churn')) AS cards(card)
LEFT JOIN observations USING (card)
GROUP BY card
