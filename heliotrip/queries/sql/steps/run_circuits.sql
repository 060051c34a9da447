-- uses: ingest_circuits
SELECT DISTINCT r.*, c_id
FROM event_runs r JOIN sites ON s_state = region JOIN ingest_circuits USING (site_id)
