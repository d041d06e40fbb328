WITH indicators AS (
    SELECT event_date, unnest([-1, 0, 1, 2, 3, 4]) AS bin,
           CASE WHEN NOT isnan(video_watched_percentage)
                THEN len([e FOR e IN [0.25, 0.5, 0.75, 1] IF e <= video_watched_percentage])
                ELSE -1 END AS own_bin
    FROM plays
),
baseline AS (
    SELECT bin, greatest(avg((bin = own_bin)::INT), 1e-6) AS b
    FROM indicators
    WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-02-14'
    GROUP BY bin
),
daily AS (
    SELECT event_date, bin, count(*) AS plays, greatest(avg((bin = own_bin)::INT), 1e-6) AS c
    FROM indicators
    WHERE event_date >= DATE '2025-02-15'
    GROUP BY event_date, bin
)
SELECT event_date, plays, sum((c - b) * ln(c / b)) AS psi,
       CASE WHEN psi >= 0.25 THEN 'Alta' WHEN psi >= 0.1 THEN 'Moderada'
            WHEN psi < 0.1 THEN 'Ninguna' END AS alert
FROM daily LEFT JOIN baseline USING (bin)
GROUP BY event_date, plays
