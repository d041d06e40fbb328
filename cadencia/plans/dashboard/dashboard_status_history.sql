WITH monitored(column_name, edges) AS (
    VALUES ('video_watched_percentage', [0.25, 0.5, 0.75, 1]),
           ('video_rating', [0.25, 0.5, 0.75, 1]),
           ('video_length_min', [10, 20, 30, 45]), ('event_hour', [6, 12, 18]),
           ('user_age', [18, 25, 35, 50])
),
days AS (
    SELECT DATE '2025-02-15' + range::INT AS report_date FROM range(45)
),
reports AS (
    SELECT report_date,
           (SELECT count(*) FROM recommendations
            WHERE event_date BETWEEN DATE '2025-02-15' AND report_date) AS impressions,
           (SELECT avg(coalesce(clicked, false)::INT) FROM recommendations
            WHERE event_date BETWEEN DATE '2025-02-15' AND report_date) AS ctr,
           (SELECT count(*) FROM plays
            WHERE event_date BETWEEN DATE '2025-02-15' AND report_date) AS plays,
           (SELECT count(*) FROM plays
            WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-02-14') AS baseline_plays
    FROM days
),
cells AS (
    FROM (SELECT event_date, video_watched_percentage, video_rating, video_length_min,
                 event_hour::DOUBLE AS event_hour, user_age::DOUBLE AS user_age
          FROM plays)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE event_date)))
),
shares AS (
    SELECT report_date, column_name,
           greatest(count(*) FILTER (event_date < DATE '2025-02-15') / baseline_plays, 1e-6) AS b,
           greatest(count(*) FILTER (event_date >= DATE '2025-02-15') / plays, 1e-6) AS c
    FROM cells
    JOIN monitored USING (column_name)
    JOIN reports ON event_date BETWEEN DATE '2025-01-01' AND report_date
    WHERE plays > 0 AND baseline_plays > 0
    GROUP BY report_date, plays, baseline_plays, column_name,
             CASE WHEN NOT isnan(x) THEN len([e FOR e IN edges IF e <= x]) END
),
worst AS (
    SELECT report_date, column_name, sum((c - b) * ln(c / b)) AS psi
    FROM shares
    GROUP BY report_date, column_name
    QUALIFY row_number() OVER (
        PARTITION BY report_date ORDER BY round(psi, 9) DESC, column_name) = 1
)
SELECT report_date, impressions, ctr, ctr >= 0.15 AS meets_target, plays,
       column_name AS drift_column, psi AS max_psi,
       CASE WHEN psi >= 0.25 THEN 'Alta' WHEN psi >= 0.1 THEN 'Moderada'
            WHEN psi < 0.1 THEN 'Ninguna' END AS drift_status
FROM reports LEFT JOIN worst USING (report_date)
