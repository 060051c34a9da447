-- uses: run_curves, offset_counts
WITH placed AS (
    SELECT run_id, ts, f, norm_power, duration, (epoch(ts)::BIGINT - time_offset) % duration AS past_grid
    FROM run_curves JOIN offset_counts USING (run_id) JOIN event_runs USING (run_id) WHERE is_default
), cut_at_end AS (
    SELECT * FROM placed QUALIFY ts <= max(ts) FILTER (past_grid = 0) OVER (PARTITION BY run_id)
), cut AS (
    SELECT * FROM cut_at_end QUALIFY ts >= min(ts) FILTER (past_grid = 1) OVER (PARTITION BY run_id)
)
SELECT run_id, to_timestamp(epoch(ts) + (duration - past_grid) % duration) AS time_group,
       last(f ORDER BY ts) AS f, avg(norm_power ORDER BY ts) AS norm_power
FROM cut
GROUP BY ALL
