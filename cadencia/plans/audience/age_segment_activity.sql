WITH people AS (
    SELECT count(*) / count(DISTINCT date_trunc('week', event_date)) AS rate, max(user_age) AS age,
           CASE WHEN age >= 50 THEN '50+ Años' WHEN age >= 35 THEN '35-49 Años'
                WHEN age >= 25 THEN '25-34 Años' ELSE '18-24 Años' END AS age_band,
           coalesce(max(user_gender_identity), 'Desconocido') AS gender
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
    GROUP BY user_id
    HAVING age >= 18
),
counted AS (
    SELECT age_band, gender, count(*) AS viewers, count(*) FILTER (rate >= 6) AS alta,
           count(*) FILTER (rate >= 3 AND rate < 6) AS media, count(*) FILTER (rate < 3) AS baja
    FROM people
    GROUP BY age_band, ROLLUP (gender)
)
SELECT *, concat_ws('/', CASE WHEN alta >= greatest(media, baja) THEN 'Alta' END,
                         CASE WHEN media >= greatest(alta, baja) THEN 'Media' END,
                         CASE WHEN baja >= greatest(alta, media) THEN 'Baja' END) AS dominant_level
FROM counted
