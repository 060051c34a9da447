-- uses: raw_droop
SELECT run_id, c_id, compliance_status FROM raw_droop WHERE threshold_pct = 50
