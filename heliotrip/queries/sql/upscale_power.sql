-- uses: site_performance, rollup_sites, raw_standards, capacity_by_standard
WITH factors AS (
    SELECT run_id, ts, s_state, standard_version, avg(site_performance_factor) AS performance_factor
    FROM site_performance JOIN rollup_sites USING (site_id) JOIN raw_standards USING (site_id) GROUP BY ALL
), installed AS (
    SELECT run_id, s_state, standard_version, size_group, last(standard_capacity ORDER BY date) AS standard_capacity
    FROM (SELECT run_id, make_timestamp(epoch_us(min(ts)))::DATE AS run_date FROM factors GROUP BY run_id)
    JOIN capacity_by_standard ON date < run_date GROUP BY ALL
)
SELECT run_id, ts, s_state, standard_version, size_group, performance_factor, standard_capacity,
       performance_factor * standard_capacity AS power_kw
FROM factors JOIN installed USING (run_id, s_state, standard_version)
