-- uses: raw_normalised
SELECT run_id, c_id, ts, c_id_daily_norm_power,
       if(elapsed BETWEEN d + 60 AND d + 420, (elapsed - d - 60) / 360, NULL) AS target_norm_power
FROM raw_normalised
