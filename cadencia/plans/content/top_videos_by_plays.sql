WITH totals AS (
    SELECT coalesce(video_name, 'Desconocido') AS title, count(*) AS n FROM plays GROUP BY 1
)
SELECT title AS video_name, row_number() OVER (ORDER BY n DESC, title)::INT AS place,
       n AS total_reproducciones, format('{:,}', n) AS bar_label
FROM totals
QUALIFY place <= 10
