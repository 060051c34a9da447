-- uses: analyse_event
WITH observed AS (
    SELECT *, (response_category IN ('3 Drop to Zero', '4 Disconnect'))::INTEGER AS tripped
    FROM analyse_event JOIN event_runs USING (run_id)
    WHERE response_category IN ('1 Ride Through', '2 Curtail', '3 Drop to Zero', '4 Disconnect')
    QUALIFY row_number() OVER (PARTITION BY c_id, event_name ORDER BY duration, run_id) = 1
), compared AS (
    SELECT *, avg(tripped) OVER (PARTITION BY event_name, region, zone, standard_version) AS peer_share FROM observed
)
SELECT manufacturer, standard_version, count(DISTINCT event_name) AS events, count(*) AS observations,
       sum(tripped)::BIGINT AS disconnections, sum(peer_share) AS expected_disconnections,
       sum(tripped) / nullif(sum(peer_share), 0) AS trip_ratio,
       avg((compliance_status = 'Compliant')::INTEGER)
           FILTER (compliance_status IN ('Compliant', 'Non-compliant Responding', 'Non-compliant'))
           AS droop_compliant_share,
       avg((reconnection_compliance_status = 'Compliant')::INTEGER)
           FILTER (reconnection_compliance_status IN ('Compliant', 'Non Compliant')) AS reconnection_compliant_share
FROM compared GROUP BY ALL
