-- uses: dedupe_readings, raw_metadata
SELECT s_state, to_timestamp(ceil(epoch(ts) / 60) * 60) AS minute_end, count(*) AS readings,
       sum(e * polarity / 60000) AS power_kw
FROM dedupe_readings JOIN raw_metadata USING (c_id)
WHERE d_key = 60 AND s_state IS NOT NULL AND isfinite(e * polarity / 60000)
  AND con_type IN ('pv_site_net', 'pv_site', 'pv_inverter_net', 'pv_inverter')
GROUP BY ALL
