-- uses: scan_event_window, offset_counts, variant_metadata
SELECT run_id, c_id, ts, site_id, standard_version, size_group, sum_ac, d, e, v, f,
       epoch(ts) - epoch(t0) AS elapsed, e * polarity / (d * 1000) AS power_kw,
       second(make_timestamp(epoch_us(ts))) % d = time_offset AS aligned
FROM scan_event_window JOIN variant_metadata USING (c_id) JOIN event_runs USING (run_id)
JOIN offset_counts USING (run_id) ANTI JOIN off_grid_postcodes ON postcode = s_postcode
WHERE is_default AND con_type IN ('pv_site_net', 'pv_site', 'pv_inverter_net', 'pv_inverter')
  AND sum_ac <= 100 AND standard_version IS NOT NULL
