-- uses: export_event_results, site_classes, fill_registry_daily
WITH taken AS (
    SELECT * FROM export_event_results JOIN site_classes USING (run_id, site_id, standard_version)
), shares AS (
    SELECT run_id, standard_version, site_class,
           count(DISTINCT c_id) / sum(count(DISTINCT c_id)) OVER (PARTITION BY run_id, standard_version) AS share
    FROM taken GROUP BY run_id, standard_version, site_class
), dated_runs AS (
    SELECT run_id, region, (make_timestamp(epoch_us(t0)) + INTERVAL 10 HOUR)::DATE AS event_date,
           if(region = 'SA', least(event_date, DATE '2020-10-01'), event_date) AS vdrt_date
    FROM event_runs
), totals AS (
    SELECT run_id, coalesce(sum(capacity) FILTER (date = '2015-10-01'), 0) / 1000 AS at_transition,
           coalesce(sum(capacity) FILTER (date = '2016-11-01'), 0) / 1000 AS at_2015,
           coalesce(sum(capacity) FILTER (date = vdrt_date), 0) / 1000 AS at_vdrt,
           coalesce(sum(capacity) FILTER (date = event_date), 0) / 1000 AS at_event
    FROM dated_runs LEFT JOIN fill_registry_daily ON state = region GROUP BY run_id
), factors AS (
    SELECT run_id, ts, standard_version, site_class, avg(site_performance_factor) AS factor FROM taken GROUP BY ALL
)
SELECT run_id, ts,
       CASE WHEN site_class IN ('Transition', 'Off at t0', 'Ambiguous') THEN site_class
            WHEN standard_version <> 'AS4777.2:2015' THEN standard_version || ' ' || site_class
            ELSE 'AS4777.2:2015 ' || CASE site_class WHEN 'Compliant' THEN 'Responding as specified'
                                                     WHEN 'Non-compliant Responding' THEN 'Partially responding'
                                                     WHEN 'Non-compliant' THEN 'Not responding'
                                                     ELSE site_class END END AS legend,
       sum(factor * share * CASE standard_version WHEN 'AS4777.3:2005' THEN at_transition
                                                  WHEN 'Transition' THEN at_2015 - at_transition
                                                  WHEN 'AS4777.2:2015' THEN at_vdrt - at_2015
                                                  ELSE at_event - at_vdrt END) AS upscaled_mw
FROM factors JOIN shares USING (run_id, standard_version, site_class) JOIN totals USING (run_id)
GROUP BY 1, 2, 3
