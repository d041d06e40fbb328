WITH dated AS (SELECT event_date, epoch(event_date) AS seconds FROM plays)
SELECT count(event_date) AS value_count, min(event_date) AS first_date,
       max(event_date) AS last_date,
       make_timestamp(floor(avg(seconds) + 0.5)::BIGINT * 1000000) AS mean,
       make_timestamp(quantile_cont(seconds, 0.25)::BIGINT * 1000000) AS p25,
       make_timestamp(quantile_cont(seconds, 0.5)::BIGINT * 1000000) AS p50,
       make_timestamp(quantile_cont(seconds, 0.75)::BIGINT * 1000000) AS p75
FROM dated
