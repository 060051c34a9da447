-- uses: repair_durations, run_circuits
SELECT run_id, c_id, ts, d, e, v, f
FROM run_circuits JOIN repair_durations USING (c_id)
WHERE ts BETWEEN load_start AND load_end AND d = duration
QUALIFY row_number() OVER (PARTITION BY run_id, c_id, ts ORDER BY d_key = d DESC) = 1
