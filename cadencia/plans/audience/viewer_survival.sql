WITH people AS (
    SELECT CASE WHEN max(user_age) >= 50 THEN '50+ Años' WHEN max(user_age) >= 35 THEN '35-49 Años'
                WHEN max(user_age) >= 25 THEN '25-34 Años'
                WHEN max(user_age) >= 18 THEN '18-24 Años'
                ELSE 'Desconocido' END AS age_band,
           max(event_date) - min(event_date) AS lifetime,
           max(max(event_date)) OVER () - 30 - min(event_date) AS observed
    FROM plays
    WHERE user_id <> 'Desconocido' AND event_date IS NOT NULL
    GROUP BY user_id
),
person_days AS (SELECT *, unnest(range(least(lifetime, observed) + 1))::INT AS "day" FROM people)
SELECT age_band, "day", count(*) AS at_risk, count(*) FILTER (lifetime = "day") AS leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY age_band ORDER BY "day") AS survival
FROM person_days
GROUP BY age_band, "day"
HAVING bool_or("day" IN (lifetime, observed))
