-- uses: raw_droop, raw_metadata
SELECT run_id, threshold_pct, standard_version, coalesce(d.compliance_status, 'NA') AS compliance_status,
       count(*) AS circuits
FROM raw_droop d JOIN raw_metadata USING (c_id)
GROUP BY ALL
