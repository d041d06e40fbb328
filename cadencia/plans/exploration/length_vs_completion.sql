SELECT video_length_min, video_watched_percentage
FROM plays
WHERE NOT isnan(video_length_min) AND NOT isnan(video_watched_percentage)
