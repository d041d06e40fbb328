WITH cells AS (
    UNPIVOT (
        SELECT event_hour::DOUBLE AS event_hour, video_watched_percentage, video_length_min,
               video_rating, user_class_per_week_goal
        FROM plays
    ) ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM (VALUES ('event_hour'), ('video_watched_percentage'), ('video_length_min'),
             ('video_rating'), ('user_class_per_week_goal')) AS wanted(column_name)
LEFT JOIN (SELECT * FROM cells WHERE NOT isnan(x)) USING (column_name)
GROUP BY column_name
