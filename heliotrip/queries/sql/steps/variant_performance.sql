-- uses: variant_cohort
WITH factors AS MATERIALIZED (
    SELECT run_id, site_id, ts, elapsed,
           if(count(power_kw) = count(*), sum(power_kw ORDER BY c_id), NULL) / nullif(sum_ac, 0) AS factor
    FROM variant_cohort WHERE aligned GROUP BY run_id, site_id, ts, elapsed, sum_ac
), at_t0 AS (
    SELECT run_id, site_id, factor AS event_factor FROM factors WHERE elapsed = 0 AND factor > 0.00001
)
SELECT run_id, site_id, ts, factor AS site_performance_factor, factor / event_factor AS site_norm_power
FROM factors LEFT JOIN at_t0 USING (run_id, site_id)
