WITH shown AS (
    SELECT DISTINCT event_date, user_id, video_name
    FROM recommendations
    WHERE event_date IS NOT NULL AND video_name IS NOT NULL AND user_id <> 'Desconocido'
),
played AS (
    SELECT DISTINCT event_date, user_id, video_name
    FROM plays SEMI JOIN shown USING (event_date, user_id)
    WHERE video_name IS NOT NULL
)
SELECT event_date, count(shown.user_id) AS shown_pairs, count(played.user_id) AS played_pairs,
       count(*) FILTER (shown.user_id = played.user_id) AS hits,
       hits / nullif(played_pairs, 0) AS recall_rate, hits / shown_pairs AS precision_rate
FROM shown FULL JOIN played USING (event_date, user_id, video_name)
GROUP BY event_date
