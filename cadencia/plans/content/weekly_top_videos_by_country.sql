WITH weekly AS (
    SELECT coalesce(user_country, 'Desconocido') AS country,
           date_trunc('week', event_date)::DATE AS monday, video_name, count(*) AS n
    FROM plays
    WHERE event_date IS NOT NULL AND video_name IS NOT NULL
    GROUP BY ALL
)
SELECT this.country AS user_country, this.monday AS week_start,
       row_number() OVER (
           PARTITION BY this.country, this.monday ORDER BY this.n DESC, this.video_name)::INT
               AS place,
       this.video_name, this.n AS plays, coalesce(earlier.n, 0) AS previous_plays
FROM weekly AS this
LEFT JOIN weekly AS earlier ON earlier.country = this.country
    AND earlier.video_name = this.video_name AND earlier.monday = this.monday - 7
QUALIFY place <= 3
