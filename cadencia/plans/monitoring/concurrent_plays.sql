WITH runs AS (
    SELECT epoch_us(event_ts) AS since,
           since + round(least(video_length_min * video_watched_percentage * 6e7, 1e18))::BIGINT
               AS until
    FROM plays
    WHERE event_ts IS NOT NULL AND video_length_min > 0 AND video_watched_percentage > 0
      AND isfinite(video_length_min) AND isfinite(video_watched_percentage)
),
hours AS (
    SELECT range AS hour_start, epoch_us(range) AS opens, opens + 3600000000 AS closes
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 HOUR)
),
loads AS (
    SELECT moment, count(*) AS running
    FROM (SELECT opens AS moment FROM hours UNION SELECT since FROM runs)
    JOIN runs ON since <= moment AND moment < until
    GROUP BY moment
),
peaks AS (
    SELECT date_trunc('hour', make_timestamp(moment)) AS hour_start, max(running) AS peak,
           make_timestamp(first(moment ORDER BY running DESC, moment)) AS peak_at
    FROM loads
    GROUP BY hour_start
),
means AS (
    SELECT hour_start, sum(least(until, closes) - greatest(since, opens)) / 3600000000 AS mean
    FROM hours JOIN runs ON since < closes AND until > opens
    GROUP BY hour_start
)
SELECT hour_start, coalesce(peak, 0) AS peak_plays, peak_at, coalesce(mean, 0) AS mean_plays
FROM hours LEFT JOIN peaks USING (hour_start) LEFT JOIN means USING (hour_start)
