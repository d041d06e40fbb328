WITH counts AS (
    SELECT model_version, model_score,
           count(*) FILTER (NOT is_test) AS train_impressions,
           count(*) FILTER (NOT is_test AND clicked) AS train_clicks,
           count(*) FILTER (is_test) AS test_impressions,
           count(*) FILTER (is_test AND clicked) AS test_clicks
    FROM (
        SELECT DISTINCT impression_id, model_version, model_score, clicked, event_date >= '2025-03-18' AS is_test
        FROM recommendations
        WHERE event_date IS NOT NULL AND model_version IS NOT NULL AND isfinite(model_score)
    )
    GROUP BY model_version, model_score
), trained AS (
    FROM counts WHERE train_impressions > 0
), spans AS (
    SELECT a.model_version, a.model_score AS low, b.model_score AS x,
           sum(b.train_clicks) OVER upwards / sum(b.train_impressions) OVER upwards AS rate
    FROM trained a JOIN trained b ON a.model_version = b.model_version AND a.model_score <= b.model_score
    WINDOW upwards AS (PARTITION BY a.model_version, a.model_score ORDER BY b.model_score)
), curves AS (
    -- The isotonic fit at a score is the greatest, over spans' starts, of the least rate over their ends.
    SELECT model_version, x, max(least_rate) AS y
    FROM (SELECT *, min(rate) OVER (PARTITION BY model_version, low ORDER BY x DESC) AS least_rate FROM spans)
    GROUP BY model_version, x
), applied AS (
    SELECT c.*, coalesce(a.y + (b.y - a.y) * (c.model_score - a.x) / (b.x - a.x), a.y, b.y) AS calibrated
    FROM counts c
    ASOF LEFT JOIN curves a ON c.model_version = a.model_version AND c.model_score >= a.x
    ASOF LEFT JOIN curves b ON c.model_version = b.model_version AND c.model_score < b.x
)
SELECT model_version, model_score, train_impressions, test_impressions, calibrated,
       sum(test_clicks * (1 - model_score) ** 2 + (test_impressions - test_clicks) * model_score ** 2) OVER own
           / nullif(sum(test_impressions) OVER own, 0) AS raw_error,
       sum(test_clicks * (1 - calibrated) ** 2 + (test_impressions - test_clicks) * calibrated ** 2) OVER own
           / nullif(sum(test_impressions) OVER own, 0) AS calibrated_error
FROM applied
WINDOW own AS (PARTITION BY model_version)
