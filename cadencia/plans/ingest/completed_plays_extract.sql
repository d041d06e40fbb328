SELECT event_id, event_date, user_id, user_country, video_name, video_watched_percentage
FROM plays
WHERE if(isnan(video_watched_percentage), NULL, video_watched_percentage) >= 0.8
  AND regexp_matches(user_country, 'colombia|perú|m[eé]xico', 'i')
