-- uses: circuit_energy_profile, ingest_circuits, site_cleaning_report
WITH judged AS (
    SELECT p.*, site_id, con_type AS old_con_type, polarity AS old_polarity, ac * 24 * 0.01 AS least_energy,
           CASE coalesce(con_type, '') IN ('pv_site_net', 'pv_site', 'pv_inverter_net')
                AND frac_day < 0.75 AND energy_day + energy_night > least_energy
                WHEN true THEN 'load' WHEN false THEN con_type END AS relabelled,
           CASE coalesce(relabelled, '') IN ('pv_site_net', 'pv_site', 'pv_inverter_net')
                AND min_power < 0 AND abs(min_power) > abs(max_power) AND 2 * energy_day > least_energy
                WHEN true THEN -polarity WHEN false THEN polarity END AS new_polarity,
           CASE max_power > ac * 0.1 AND -min_power > ac * 0.1
                WHEN true THEN 'mixed' WHEN false THEN relabelled END AS new_con_type
    FROM circuit_energy_profile p JOIN ingest_circuits USING (c_id) JOIN site_cleaning_report USING (site_id)
)
SELECT c_id, site_id, new_con_type AS con_type, new_polarity AS polarity, sunrise, sunset, min_power, max_power,
       frac_day, old_con_type, (new_con_type <> old_con_type)::INTEGER AS con_type_changed,
       (new_polarity <> old_polarity)::INTEGER AS polarity_changed
FROM judged
