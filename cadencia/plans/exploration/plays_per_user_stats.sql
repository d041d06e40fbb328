SELECT count(*) AS viewers, avg(n) AS mean_plays, quantile_cont(n, 0.5) AS p50_plays,
       quantile_cont(n, 0.9) AS p90_plays, quantile_cont(n, 0.99) AS p99_plays, max(n) AS max_plays
FROM (SELECT count(*) AS n FROM plays WHERE user_id <> 'Desconocido' GROUP BY user_id)
