WITH monitored(column_name, edges) AS (
    VALUES ('video_watched_percentage', [0.25, 0.5, 0.75, 1]),
           ('video_rating', [0.25, 0.5, 0.75, 1]),
           ('video_length_min', [10, 20, 30, 45]), ('event_hour', [6, 12, 18]),
           ('user_age', [18, 25, 35, 50])
),
compared AS (
    SELECT event_date >= DATE '2025-02-15' AS launched, video_watched_percentage, video_rating,
           video_length_min, event_hour::DOUBLE AS event_hour, user_age::DOUBLE AS user_age
    FROM plays
    WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
),
cells AS (
    FROM compared UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE launched)))
),
shares AS (
    SELECT column_name,
           count(*) FILTER (NOT launched)
               / (SELECT nullif(count(*), 0) FROM compared WHERE NOT launched) AS b,
           count(*) FILTER (launched) / (SELECT nullif(count(*), 0) FROM compared WHERE launched)
               AS c
    FROM cells JOIN monitored USING (column_name)
    GROUP BY column_name, CASE WHEN NOT isnan(x) THEN len([e FOR e IN edges IF e <= x]) END
),
floored AS (
    SELECT column_name, greatest(b, 1e-6) AS b, greatest(c, 1e-6) AS c
    FROM shares
    WHERE shares.b + shares.c IS NOT NULL
)
SELECT column_name, sum((c - b) * ln(c / b)) AS psi,
       CASE WHEN psi >= 0.25 THEN 'Alta' WHEN psi >= 0.1 THEN 'Moderada'
            WHEN psi < 0.1 THEN 'Ninguna' END AS alert
FROM monitored LEFT JOIN floored USING (column_name)
GROUP BY column_name
