SELECT count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
       clicks / nullif(impressions, 0) AS ctr, ctr >= 0.15 AS meets_target
FROM recommendations
