-- uses: analyse_event
WITH graded AS (
    SELECT run_id, site_id, standard_version, count(*) AS circuits,
           if(count(DISTINCT compliance_status) > 1, 'Ambiguous', min(compliance_status)) AS status
    FROM analyse_event GROUP BY ALL
    HAVING count(*) = count(*) FILTER (compliance_status NOT IN ('Not enough data', 'Undefined', 'UFLS Dropout'))
)
SELECT * EXCLUDE (status),
       CASE WHEN standard_version = 'Transition' THEN 'Transition'
            WHEN standard_version <> 'AS4777.3:2005' THEN status
            WHEN status IN ('Ambiguous', 'Off at t0', 'Disconnect/Drop to Zero') THEN status
            ELSE 'Ride through/Curtail' END AS site_class
FROM graded
