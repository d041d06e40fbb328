WITH listed AS (
    SELECT class_intensity,
           unnest(list_distinct([trim(x, ' ') FOR x IN string_split(class_rhythms, ',')])) AS rhythm
    FROM plays
),
leading_levels AS (
    SELECT rhythm, class_intensity,
           list_position(['Low', 'Medium', 'High'], class_intensity) AS level
    FROM listed
    WHERE level IS NOT NULL
    GROUP BY rhythm, class_intensity
    QUALIFY rank() OVER (PARTITION BY rhythm ORDER BY count(*) DESC) = 1
)
SELECT rhythm, row_number() OVER (ORDER BY count(*) DESC, rhythm)::INT AS place, count(*) AS plays,
       100 * count(*) / (SELECT count(*) FROM plays) AS share_pct,
       (SELECT string_agg(class_intensity, '/' ORDER BY level)
        FROM leading_levels WHERE leading_levels.rhythm = listed.rhythm) AS dominant_intensity
FROM listed
WHERE rhythm <> ''
GROUP BY rhythm
QUALIFY place <= 5
