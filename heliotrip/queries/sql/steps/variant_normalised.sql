-- uses: variant_cohort, variant_circuits, repair_durations
WITH highest AS (
    SELECT c_id, max(e * polarity / nullif(d::DOUBLE * 1000, 0)) AS max_power
    FROM repair_durations JOIN variant_circuits USING (c_id) GROUP BY c_id
), at_t0 AS (
    SELECT run_id, c_id, power_kw AS event_power FROM variant_cohort WHERE aligned AND elapsed = 0
)
SELECT *, power_kw / nullif(event_power, 0) AS c_id_norm_power,
       power_kw / nullif(max_power, 0) AS c_id_daily_norm_power,
       event_power / nullif(max_power, 0) AS pre_event_norm_power
FROM variant_cohort LEFT JOIN at_t0 USING (run_id, c_id) LEFT JOIN highest USING (c_id)
WHERE aligned
