-- uses: dedupe_readings
SELECT s_state AS region, c_id, ts, d_key, e, v, f
FROM dedupe_readings JOIN (SELECT DISTINCT c_id, s_state FROM circuits JOIN sites USING (site_id)) USING (c_id)
WHERE s_state IN ('QLD', 'NSW', 'VIC', 'SA', 'TAS', 'WA')
