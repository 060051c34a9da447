-- uses: variant_sample, variant_zones, variant_normalised, detect_load_shedding, variant_droop, variant_reconnections
SELECT s.* EXCLUDE (response_category, disconnected, usable), lat, lon, distance, zone, max_power,
       ufls_status, pre_event_sampled_seconds, post_event_sampled_seconds, response_category, compliance_status,
       reconnection_compliance_status, reconnection_time, ramp_above_threshold
FROM variant_sample s
LEFT JOIN variant_zones USING (run_id, site_id)
LEFT JOIN (SELECT DISTINCT c_id, max_power FROM variant_normalised) USING (c_id)
LEFT JOIN detect_load_shedding USING (run_id, c_id)
LEFT JOIN (FROM variant_droop WHERE threshold_pct = 50) USING (run_id, c_id)
LEFT JOIN variant_reconnections USING (run_id, c_id)
