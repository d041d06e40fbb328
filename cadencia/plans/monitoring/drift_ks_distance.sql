WITH cells AS (
    UNPIVOT (
        SELECT event_date >= DATE '2025-02-15' AS launched, video_watched_percentage,
               video_length_min, video_rating
        FROM plays
        WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    ) ON COLUMNS(* EXCLUDE launched) INTO NAME column_name VALUE x
),
gaps AS (
    SELECT column_name, launched,
           sum(launched::INT) OVER upto / nullif(sum(launched::INT) OVER whole, 0)
           - sum(1 - launched::INT) OVER upto / nullif(sum(1 - launched::INT) OVER whole, 0) AS gap
    FROM cells
    WHERE NOT isnan(x)
    WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, count(*) FILTER (NOT launched) AS baseline_values,
       count(*) FILTER (launched) AS current_values, max(abs(gap)) AS distance
FROM (VALUES ('video_watched_percentage'), ('video_length_min'), ('video_rating'))
    AS wanted(column_name)
LEFT JOIN gaps USING (column_name)
GROUP BY column_name
