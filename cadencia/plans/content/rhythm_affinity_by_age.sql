WITH adults AS (
    SELECT class_rhythms,
           CASE WHEN user_age >= 50 THEN '50+ Años' WHEN user_age >= 35 THEN '35-49 Años'
                WHEN user_age >= 25 THEN '25-34 Años' ELSE '18-24 Años' END AS age_band,
           count(*) OVER (PARTITION BY age_band) AS band_rows, count(*) OVER () AS all_rows
    FROM plays
    WHERE user_age >= 18
),
listed AS (
    SELECT *, unnest(list_distinct([trim(x, ' ') FOR x IN string_split(class_rhythms, ',')]))
               AS rhythm
    FROM adults
)
SELECT age_band, rhythm, count(*) AS plays, count(*) / max(band_rows) AS band_share,
       band_share / (sum(count(*)) OVER (PARTITION BY rhythm) / max(all_rows)) AS lift
FROM listed
WHERE rhythm <> ''
GROUP BY age_band, rhythm
