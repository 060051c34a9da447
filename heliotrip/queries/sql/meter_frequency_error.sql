-- uses: repair_durations, ingest_circuits, rollup_sites, ingest_frequency
WITH covered AS (
    SELECT c_id, ts, d_key, d, f, s_state AS region, epoch(ts) - unnest(range(d)) AS second
    FROM repair_durations JOIN ingest_circuits USING (c_id) JOIN rollup_sites USING (site_id)
    WHERE f IS NOT NULL AND d IN (5, 30, 60)
), compared AS (
    SELECT c_id, c.d, c.region, c.f, avg(g.f) AS grid_f
    FROM covered c JOIN ingest_frequency g ON g.region = c.region AND epoch(g.ts) = second
    GROUP BY c_id, c.ts, d_key, c.d, c.region, c.f
)
SELECT c_id, d, region, count(*) AS readings, avg(f) AS mean_f, avg(grid_f) AS mean_grid_f,
       sqrt(avg((f - grid_f) ** 2)) AS rms_error, max(abs(f - grid_f)) AS max_error
FROM compared GROUP BY c_id, d, region
