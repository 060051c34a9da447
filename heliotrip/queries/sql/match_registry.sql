-- uses: clean_sample, capacity_as_of, check_event_window
WITH sampled AS (
    SELECT run_id, standard_version, manufacturer, count(*) AS sample_size,
           count(*) FILTER (disconnected) AS disconnections
    FROM clean_sample WHERE usable GROUP BY ALL
)
SELECT run_id, standard_version, manufacturer, sample_size, disconnections, registry_capacity,
       CASE WHEN as_of IS NULL THEN 'sample' WHEN sample_size IS NULL THEN 'registry' ELSE 'both' END AS found_in
FROM sampled FULL JOIN capacity_as_of USING (run_id, standard_version, manufacturer)
WHERE run_id IN (SELECT run_id FROM check_event_window WHERE passed)
