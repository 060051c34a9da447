-- uses: analyse_event, clean_normalised, clean_performance
SELECT run_id, c_id, ts, e, v, f, power_kw, c_id_norm_power, site_performance_factor, c_id_daily_norm_power,
       s.* EXCLUDE (run_id, c_id)
FROM analyse_event s JOIN clean_normalised USING (run_id, c_id, site_id)
JOIN clean_performance USING (run_id, site_id, ts)
