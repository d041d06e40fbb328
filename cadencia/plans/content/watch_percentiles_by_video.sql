WITH timed AS (SELECT video_name, video_length_min * video_watched_percentage AS x FROM plays)
SELECT video_name, count(*) AS plays, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90
FROM timed
WHERE video_name IS NOT NULL AND NOT isnan(x)
GROUP BY video_name
