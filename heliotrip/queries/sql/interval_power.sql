-- uses: repair_durations, ingest_circuits
SELECT c_id, ts, d_key, site_id, con_type, d, e * polarity AS e_polarity,
       e_polarity / nullif(d::DOUBLE * 1000, 0) AS power_kw
FROM repair_durations JOIN ingest_circuits USING (c_id)
