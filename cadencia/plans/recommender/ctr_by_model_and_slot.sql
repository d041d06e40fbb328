SELECT model_version, slot, count(DISTINCT impression_id) AS impressions,
       count(DISTINCT impression_id) FILTER (clicked) AS clicks, clicks / impressions AS ctr,
       sqrt(ctr * (1 - ctr) / impressions) AS standard_error,
       CASE WHEN ctr - 1.96 * standard_error >= 0.15 THEN 'above'
            WHEN ctr + 1.96 * standard_error < 0.15 THEN 'below' ELSE 'unclear' END AS verdict
FROM recommendations
GROUP BY model_version, slot
