WITH clean AS (
    SELECT event_date, coalesce(user_id, 'Desconocido') AS viewer,
           if(isnan(video_watched_percentage), NULL, video_watched_percentage) AS watched,
           if(isnan(video_rating), NULL, video_rating) AS rating
    FROM plays
),
viewers AS (SELECT count(*) AS n, coalesce(max(watched), 0) AS best FROM clean GROUP BY viewer)
SELECT 1 AS line_no, 'date_range' AS kpi, min(event_date) || ' / ' || max(event_date) AS label
FROM clean
UNION ALL SELECT 2, 'unique_users', format('{:,}', count(*)) FROM viewers
UNION ALL SELECT 3, 'events', format('{:,}', count(*)) FROM clean
UNION ALL SELECT 4, 'mean_plays', format('{:,.2f}', avg(n)) FROM viewers
UNION ALL SELECT 5, 'p90_plays', format('{:,}', round_even(quantile_cont(n, 0.9), 0)::BIGINT)
          FROM viewers
UNION ALL SELECT 6, 'mean_watched', printf('%.1f%%', avg(watched) * 100) FROM clean
UNION ALL SELECT 7, 'mean_rating', printf('%.1f%%', avg(rating) * 100) FROM clean
UNION ALL SELECT 8, 'reach_90', printf('%.1f%%', avg((best >= 0.9)::INT) * 100) FROM viewers
UNION ALL SELECT 9, 'reach_80', printf('%.1f%%', avg((best >= 0.8)::INT) * 100) FROM viewers
UNION ALL SELECT 10, 'reach_50', printf('%.1f%%', avg((best >= 0.5)::INT) * 100) FROM viewers
