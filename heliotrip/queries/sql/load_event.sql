-- uses: scan_event_window, raw_metadata, clean_metadata
SELECT run_id, variant, c_id, ts, site_id, con_type, polarity, s_state, s_postcode, install_date, standard_version,
       size_group, sum_ac, first_ac, manufacturer, model, d, e, v, f,
       e * polarity / (d * 1000) AS power_kw, (second(make_timestamp(epoch_us(ts))) % d)::INTEGER AS time_offset
FROM scan_event_window JOIN (FROM raw_metadata UNION ALL FROM clean_metadata) USING (c_id)
