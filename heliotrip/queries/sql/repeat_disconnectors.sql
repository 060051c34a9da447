-- uses: raw_responses, raw_metadata
SELECT c_id, site_id, manufacturer, count(DISTINCT event_name) AS events_observed,
       count(DISTINCT event_name) FILTER (disconnected) AS events_tripped, events_tripped >= 2 AS is_repeat,
       max(t0) FILTER (disconnected) AS last_trip_t0
FROM raw_responses JOIN event_runs USING (run_id) JOIN raw_metadata USING (c_id)
WHERE usable
GROUP BY c_id, site_id, manufacturer
HAVING bool_or(disconnected)
