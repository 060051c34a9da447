-- uses: raw_cohort, response_category
WITH voltages AS (
    SELECT run_id, c_id, standard_version, any_value(v) FILTER (elapsed = 0) AS v0,
           min(v) FILTER (elapsed > 0 AND elapsed <= 300) AS v1
    FROM raw_cohort WHERE aligned AND v > 0 GROUP BY ALL
)
SELECT run_id, standard_version, if(v1 > v0, 0, floor(100 * (v0 - v1) / v0))::INTEGER AS dip_pct, count(*) AS circuits,
       count(*) FILTER (disconnected) AS disconnections, avg(disconnected::INTEGER) AS proportion,
       avg(v0) AS pre_event_voltage, avg(v1) AS lowest_voltage
FROM voltages JOIN response_category r USING (run_id, c_id)
WHERE v0 IS NOT NULL AND v1 IS NOT NULL
  AND r.response_category IN ('1 Ride Through', '2 Curtail', '3 Drop to Zero', '4 Disconnect')
GROUP BY 1, 2, 3
