SELECT event_id, event_date, event_hour,
       coalesce(user_id, 'Desconocido') AS user_id,
       coalesce(user_country, 'Desconocido') AS user_country,
       coalesce(user_age::VARCHAR, 'Desconocido') AS user_age,
       coalesce(user_gender_identity, 'Desconocido') AS user_gender_identity,
       coalesce(video_name, 'Desconocido') AS video_name,
       coalesce(class_rhythms, 'Desconocido') AS class_rhythms,
       coalesce(class_intensity, 'Desconocido') AS class_intensity,
       if(isnan(video_length_min), NULL, video_length_min) AS video_length_min,
       if(isnan(video_watched_percentage), NULL, video_watched_percentage)
           AS video_watched_percentage,
       if(isnan(video_rating), NULL, video_rating) AS video_rating,
       if(isnan(user_class_per_week_goal), NULL, user_class_per_week_goal)
           AS user_class_per_week_goal
FROM plays
