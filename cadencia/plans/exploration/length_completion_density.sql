SELECT floor(video_length_min / 5)::BIGINT AS length_bin,
       floor(video_watched_percentage * 10)::BIGINT AS completion_bin, count(*) AS plays
FROM plays
WHERE isfinite(video_length_min) AND isfinite(video_watched_percentage)
GROUP BY ALL
