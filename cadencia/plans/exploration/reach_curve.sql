WITH clean AS (
    SELECT coalesce(user_id, 'Desconocido') AS viewer,
           if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched
    FROM plays
),
levels AS (
    SELECT pct::INT AS threshold_pct,
           (SELECT count(DISTINCT viewer) FROM clean WHERE watched >= pct / 100) AS viewers
    FROM generate_series(0, 100, 5) AS steps(pct)
),
shares AS (
    SELECT *, viewers / (SELECT nullif(count(DISTINCT viewer), 0) FROM clean) AS reach FROM levels
)
SELECT *, printf('%.1f%%', reach * 100) AS reach_label FROM shares
