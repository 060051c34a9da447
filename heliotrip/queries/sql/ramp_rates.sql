-- uses: raw_ramps
SELECT run_id, c_id, ts, x AS c_id_daily_norm_power, ramp_rate FROM raw_ramps
