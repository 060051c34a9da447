-- uses: raw_normalised
SELECT run_id, c_id, ts, power_kw, event_power, c_id_norm_power FROM raw_normalised
