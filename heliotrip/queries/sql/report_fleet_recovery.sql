-- uses: export_event_results, capacity_by_standard
WITH factors AS (
    SELECT run_id, ts, s_state, standard_version, avg(site_performance_factor) AS factor
    FROM (SELECT DISTINCT run_id, site_id, ts, s_state, standard_version, site_performance_factor FROM export_event_results)
    GROUP BY ALL
), installed AS (
    SELECT run_id, s_state, standard_version, size_group, last(standard_capacity ORDER BY date) AS capacity_kw
    FROM (SELECT run_id, make_timestamp(epoch_us(min(ts)))::DATE AS run_date FROM factors GROUP BY run_id)
    JOIN capacity_by_standard ON date < run_date GROUP BY ALL
), series AS MATERIALIZED (
    SELECT run_id, standard_version, ts, t0, duration, epoch(ts) - epoch(t0) AS elapsed, sum(factor * capacity_kw) AS p
    FROM factors JOIN installed USING (run_id, s_state, standard_version) JOIN event_runs USING (run_id)
    WHERE s_state = region AND factor * capacity_kw IS NOT NULL AND ts >= t0 GROUP BY ALL
), levels AS MATERIALIZED (
    SELECT *, NOT p > pre_event_kw * 0.95 AS low
    FROM series JOIN (SELECT run_id, standard_version, p AS pre_event_kw FROM series WHERE elapsed = 0 AND p > 0)
    USING (run_id, standard_version)
), windows AS (
    SELECT run_id, standard_version, min(p) AS lowest_kw, max(ts) FILTER (low) AS last_low
    FROM levels WHERE elapsed <= 300 GROUP BY ALL
), recoveries AS (
    SELECT run_id, standard_version, lowest_kw,
           if(last_low IS NULL, t0, min(ts) FILTER (ts > last_low AND NOT low)) AS recovered_ts
    FROM levels JOIN windows USING (run_id, standard_version) GROUP BY run_id, standard_version, lowest_kw, last_low, t0
)
SELECT run_id, standard_version, pre_event_kw, lowest_kw, pre_event_kw - lowest_kw AS drop_kw, recovered_ts,
       sum(greatest(pre_event_kw - p, 0) * duration / 3600) AS energy_lost_kwh
FROM levels JOIN recoveries USING (run_id, standard_version)
WHERE recovered_ts IS NULL OR ts <= recovered_ts GROUP BY ALL
