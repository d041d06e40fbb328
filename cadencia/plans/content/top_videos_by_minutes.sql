WITH totals AS (
    SELECT coalesce(video_name, 'Desconocido') AS title,
           round(coalesce(sum(minutes_watched) FILTER (NOT isnan(minutes_watched)), 0), 6) AS total
    FROM (SELECT *, video_length_min * video_watched_percentage AS minutes_watched FROM plays)
    GROUP BY 1
)
SELECT title AS video_name, row_number() OVER (ORDER BY total DESC, title)::INT AS place,
       total AS actual_watched_video_min, format('{:,}', trunc(total)::BIGINT) AS bar_label
FROM totals
QUALIFY place <= 10
