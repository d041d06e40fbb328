WITH hours AS (
    SELECT user_id, event_hour AS usual_hour
    FROM plays
    WHERE event_hour BETWEEN 0 AND 23
    GROUP BY user_id, event_hour
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_hour) = 1
),
listed AS (
    SELECT user_id,
           unnest(list_distinct([trim(x, ' ') FOR x IN string_split(class_rhythms, ',')])) AS rhythm
    FROM plays
),
rhythms AS (
    SELECT user_id, rhythm AS favourite_rhythm
    FROM listed
    WHERE rhythm <> ''
    GROUP BY user_id, rhythm
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, rhythm) = 1
),
leading_levels AS (
    SELECT user_id, class_intensity,
           list_position(['Low', 'Medium', 'High'], class_intensity) AS level
    FROM plays
    WHERE level IS NOT NULL
    GROUP BY user_id, class_intensity
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY count(*) DESC) = 1
),
intensities AS (
    SELECT user_id, string_agg(class_intensity, '/' ORDER BY level) AS dominant_intensity
    FROM leading_levels
    GROUP BY user_id
)
SELECT user_id, count(*) AS plays, count(DISTINCT event_date) AS active_days,
       count(DISTINCT video_name) AS videos, max(event_date) AS last_date,
       avg(video_watched_percentage) FILTER (NOT isnan(video_watched_percentage)) AS mean_watched,
       usual_hour, favourite_rhythm, dominant_intensity,
       first(user_country ORDER BY received_at DESC, user_country)
           FILTER (user_country IS NOT NULL) AS latest_country
FROM plays
LEFT JOIN hours USING (user_id)
LEFT JOIN rhythms USING (user_id)
LEFT JOIN intensities USING (user_id)
WHERE user_id <> 'Desconocido'
GROUP BY ALL
