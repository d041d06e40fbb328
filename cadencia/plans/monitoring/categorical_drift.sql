WITH compared AS (
    SELECT event_date >= DATE '2025-02-15' AS launched, user_country, user_gender_identity,
           video_name, class_intensity
    FROM plays
    WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
),
counted AS (
    SELECT column_name, x, count(*) FILTER (NOT launched) AS before,
           count(*) FILTER (launched) AS after,
           (SELECT count(*) FROM compared WHERE NOT launched) AS n,
           (SELECT count(*) FROM compared WHERE launched) AS m
    FROM compared UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE launched)))
    GROUP BY column_name, x
),
parts AS (
    SELECT column_name, common, CASE WHEN common THEN x END AS label,
           sum(before) / n AS b, sum(after) / m AS c, 1 / n + 1 / m AS luck,
           (greatest(c, 1e-6) - greatest(b, 1e-6)) * ln(greatest(c, 1e-6) / greatest(b, 1e-6))
               AS part
    FROM (SELECT *, (before + after) * least(n, m) >= 20 * (n + m) AS common FROM counted)
    WHERE n > 0 AND m > 0
    GROUP BY column_name, common, label, n, m
),
indexes AS (
    SELECT column_name, greatest(sum(part) - (count(*) - 1) * max(luck), 0) AS psi,
           CASE WHEN psi >= 0.25 THEN 'Alta' WHEN psi >= 0.1 THEN 'Moderada'
                ELSE 'Ninguna' END AS alert,
           last(label ORDER BY part, label NULLS FIRST) FILTER (common AND part > 0) AS top_mover,
           last(100 * (c - b) ORDER BY part, label NULLS FIRST) FILTER (common AND part > 0)
               AS change_points
    FROM parts
    GROUP BY column_name
)
FROM (VALUES ('user_country'), ('user_gender_identity'), ('video_name'), ('class_intensity'))
     AS wanted(column_name)
LEFT JOIN indexes USING (column_name)
