-- uses: ideal_response, ingest_frequency
WITH marked AS (
    SELECT region, ts, max(f) OVER (PARTITION BY region ORDER BY epoch(ts) RANGE 59 PRECEDING) <= 50.15 AS calm
    FROM ingest_frequency
)
SELECT region, min(ts) AS start_ts, max(ts) AS end_ts, last(calm ORDER BY ts) AS closed, count(*) AS samples,
       max(f) AS peak_f, min(norm_power) AS min_norm_power
FROM ideal_response JOIN marked USING (region, ts)
GROUP BY region, episode
