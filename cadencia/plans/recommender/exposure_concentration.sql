WITH titles AS (SELECT DISTINCT video_name FROM video_catalog WHERE video_name IS NOT NULL),
shown AS (
    SELECT model_version, count(DISTINCT impression_id) AS n,
           row_number() OVER (PARTITION BY model_version ORDER BY n DESC) AS place
    FROM recommendations JOIN titles USING (video_name)
    WHERE model_version IS NOT NULL
    GROUP BY model_version, video_name
),
spread AS (
    SELECT model_version, sum(abs(one.n - other.n)) AS among_shown,
           (SELECT count(*) FROM titles) AS catalog_size
    FROM shown AS one JOIN shown AS other USING (model_version)
    GROUP BY model_version
)
SELECT model_version, sum(n)::BIGINT AS impressions, count(*) AS videos_shown,
       sum(n) FILTER (place <= 10) / impressions AS top_10_share,
       (among_shown + 2 * (catalog_size - videos_shown) * impressions)
           / (2 * catalog_size * impressions) AS gini
FROM shown JOIN spread USING (model_version)
GROUP BY model_version, among_shown, catalog_size
