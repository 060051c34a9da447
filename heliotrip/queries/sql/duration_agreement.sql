-- uses: raw_responses
WITH seen AS (SELECT * FROM raw_responses JOIN event_runs USING (run_id))
SELECT fine.run_id AS fine_run_id, coarse.run_id AS coarse_run_id,
       coalesce(fine.response_category, 'NA') AS fine_category,
       coalesce(coarse.response_category, 'NA') AS coarse_category, count(*) AS circuits
FROM seen fine JOIN seen coarse USING (c_id, event_name, region, t0)
WHERE fine.duration < coarse.duration
GROUP BY ALL
