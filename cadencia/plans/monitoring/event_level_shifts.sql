WITH RECURSIVE counts AS (
    SELECT coalesce(event_name, 'Desconocido') AS event_name, event_date, count(*) AS events
    FROM app_events GROUP BY 1, 2
), days AS (
    SELECT names.event_name, day, DATE '2025-01-01' + day::INT AS date, coalesce(events, 0) AS n,
           coalesce(events, 0) - avg(coalesce(events, 0)) OVER (PARTITION BY names.event_name, day % 7) AS x
    FROM (SELECT DISTINCT event_name FROM counts) names
    CROSS JOIN range(90) AS calendar(day)
    LEFT JOIN counts ON counts.event_name = names.event_name AND event_date = DATE '2025-01-01' + day::INT
), series AS (
    SELECT event_name, list(x ORDER BY day) AS xs FROM days GROUP BY event_name
), best AS (
    -- Going back from the end, plans[k] is the cheapest way to cut the days from start + k - 1 on.
    SELECT event_name, xs, ln(90) * list_avg([(xs[i + 1] - xs[i]) ** 2 FOR i IN range(1, 90)]) AS penalty,
           90 AS start, [{'rounded': 0::DOUBLE, 'segments': 0, 'starts': []::INT[], 'cost': 0::DOUBLE}] AS plans
    FROM series
    UNION ALL
    SELECT event_name, xs, penalty, start - 1,
           list_prepend(list_min([
               {'rounded': round(costs[k], 7), 'segments': plans[k].segments + 1,
                'starts': list_prepend(start - 1, plans[k].starts), 'cost': costs[k]}
               FOR k IN range(1, len(plans) + 1)
           ]), plans)
    FROM (
        SELECT *, [
            if(k < 7, 1e30, k * list_var_pop(xs[start:start + k - 1]) + penalty + plans[k].cost)
            FOR k IN range(1, len(plans) + 1)
        ] AS costs
        FROM best WHERE start > 0
    )
), numbered AS (
    SELECT days.*, len([s FOR s IN plans[1].starts IF s <= day]) AS segment
    FROM days JOIN best USING (event_name) WHERE start = 0
)
SELECT event_name, min(date) AS start_date, max(date) AS end_date, avg(n) AS daily_mean,
       avg(x) - lag(avg(x)) OVER (PARTITION BY event_name ORDER BY segment) AS shift
FROM numbered
GROUP BY event_name, segment
