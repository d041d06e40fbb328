-- Exact counts, which the estimates equal as long as no audience outgrows its sketch.
WITH labelled AS (
    SELECT user_id, unnest(list_concat(
        ['week:' || date_trunc('week', event_date)::DATE,
         'bucket:' || CASE WHEN video_watched_percentage < 0 THEN NULL
                           WHEN video_watched_percentage < 0.25 THEN '0 - 25%'
                           WHEN video_watched_percentage < 0.5 THEN '25 - 50%'
                           WHEN video_watched_percentage < 0.75 THEN '50 - 75%'
                           WHEN video_watched_percentage < 1 THEN '75 - 100%' END],
        ['rhythm:' || trim(entry, ' ') FOR entry IN string_split(class_rhythms, ',')]
    )) AS audience
    FROM plays WHERE user_id <> 'Desconocido'
), audiences AS (
    SELECT audience, list(DISTINCT user_id) AS viewers FROM labelled WHERE audience <> 'rhythm:' GROUP BY audience
)
SELECT a.audience, b.audience AS other_audience, len(a.viewers) AS viewers_estimate,
       len(list_intersect(a.viewers, b.viewers)) AS shared_estimate,
       viewers_estimate - shared_estimate AS only_estimate
FROM audiences a JOIN audiences b ON a.audience <> b.audience
