-- uses: variant_cohort
WITH levels AS (
    SELECT run_id, c_id, power_kw, first_value(power_kw) OVER trace AS p0, power_kw / nullif(p0, 0) AS level,
           lag(power_kw) OVER trace / nullif(p0, 0) AS previous_level
    FROM variant_cohort WHERE elapsed BETWEEN 0 AND 300
    WINDOW trace AS (PARTITION BY run_id, c_id ORDER BY ts)
)
SELECT run_id, c_id, p0 AS event_power, count(*) - 1 AS num_data_points,
       if(count(power_kw) = count(*), min(level), NULL) AS min_norm_power,
       CASE WHEN count(power_kw) < count(*) THEN NULL
            WHEN p0 > 0.1 AND min(level) < 0.05 THEN 1 + count(*) FILTER (level < 0.05 AND previous_level < 0.05)
            ELSE 0 END AS num_con_zeros
FROM levels
GROUP BY run_id, c_id, p0
