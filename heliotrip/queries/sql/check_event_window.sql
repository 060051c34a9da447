-- uses: scan_event_window
SELECT run_id, count(ts) AS readings, count(*) FILTER (ts = t0) AS readings_at_t0,
       load_start < load_end AS start_before_end,
       t0 BETWEEN load_start AND load_end AS t0_in_range,
       epoch(t0) + 300 <= epoch(load_end) AS window_in_range,
       start_before_end AND t0_in_range AND window_in_range AND readings_at_t0 > 0 AS passed
FROM event_runs LEFT JOIN scan_event_window USING (run_id)
GROUP BY run_id, load_start, load_end, t0
