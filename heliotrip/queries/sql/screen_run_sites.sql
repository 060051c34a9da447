-- uses: check_sites, rollup_sites, cohort_filter
WITH broken AS (
    SELECT site_id, bool_or(rule = 'unknown state') AS unknown_state, bool_or(rule = 'several states') AS several_states,
           bool_or(rule = 'several postcodes') AS several_postcodes
    FROM check_sites WHERE rule != 'missing ac' GROUP BY site_id
), supplied AS (
    SELECT run_id, site_id, count(DISTINCT c_id) AS circuits, count(*) AS readings
    FROM cohort_filter WHERE aligned GROUP BY ALL
)
SELECT run_id, site_id, unknown_state, several_states, several_postcodes, s_state, s_postcode,
       s_state IS NOT NULL AND s_state != region AS outside_region,
       coalesce(supplied.circuits, 0) AS circuits, coalesce(supplied.readings, 0) AS readings
FROM event_runs JOIN (SELECT DISTINCT site_id, s_state AS region FROM sites) USING (region) JOIN broken USING (site_id)
LEFT JOIN rollup_sites USING (site_id) LEFT JOIN supplied USING (run_id, site_id)
