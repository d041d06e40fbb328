SELECT count(*) FILTER (event_date BETWEEN DATE '2025-01-01' AND DATE '2025-02-14')
           AS baseline_events,
       count(*) FILTER (event_date BETWEEN DATE '2025-02-15' AND DATE '2025-03-31')
           AS current_events,
       100 * (current_events - baseline_events) / nullif(baseline_events, 0) AS change_pct
FROM app_events
