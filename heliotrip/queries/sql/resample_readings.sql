-- uses: repair_durations, ingest_circuits
WITH seconds AS (
    SELECT *, unnest(generate_series(epoch(ts)::BIGINT - d + 1, epoch(ts)::BIGINT)) AS second_end
    FROM repair_durations WHERE e IS NOT NULL AND d > 0
), owned AS (
    SELECT * FROM seconds QUALIFY row_number() OVER (PARTITION BY c_id, second_end ORDER BY d, ts, d != d_key) = 1
), minutes AS (
    SELECT c_id, to_timestamp(ceil(second_end / 60) * 60) AS minute_end, count(*)::INTEGER AS covered_seconds,
           fsum(e / d) AS e, avg(v) AS v, avg(f) AS f
    FROM owned GROUP BY ALL
)
SELECT c_id, minute_end, covered_seconds, e, e * polarity / (covered_seconds * 1000) AS power_kw, v, f
FROM minutes LEFT JOIN ingest_circuits USING (c_id)
