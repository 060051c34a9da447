-- uses: raw_normalised
SELECT run_id, c_id, ts, c_id_daily_norm_power, pre_event_norm_power FROM raw_normalised
