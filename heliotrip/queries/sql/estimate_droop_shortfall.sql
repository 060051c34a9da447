-- uses: export_event_results, downsample_response, report_fleet_recovery
WITH cuts AS (
    SELECT run_id, standard_version, ts, pre_event_kw, pre_event_kw * (1 - norm_power) AS required_kw,
           response_category IN ('3 Drop to Zero', '4 Disconnect') AS tripped,
           pre_event_kw * (1 - c_id_norm_power) / count(*) OVER (PARTITION BY run_id, standard_version, ts) AS cut
    FROM export_event_results
    JOIN (SELECT run_id, time_group AS ts, norm_power FROM downsample_response) USING (run_id, ts)
    JOIN report_fleet_recovery USING (run_id, standard_version)
    WHERE c_id_norm_power IS NOT NULL
      AND response_category IN ('1 Ride Through', '2 Curtail', '3 Drop to Zero', '4 Disconnect')
)
SELECT run_id, standard_version, ts, count(*) AS circuits, pre_event_kw, required_kw,
       sum(if(tripped, 0, cut)) AS curtailed_kw, sum(if(tripped, cut, 0)) AS tripped_kw,
       required_kw - sum(cut) AS shortfall_kw
FROM cuts GROUP BY run_id, standard_version, ts, pre_event_kw, required_kw
