-- uses: scan_event_window, raw_metadata
WITH offsets AS (
    SELECT run_id, (second(make_timestamp(epoch_us(ts))) % d)::INTEGER AS time_offset,
           ts = min(ts) OVER (PARTITION BY run_id, c_id) AS is_first
    FROM scan_event_window SEMI JOIN raw_metadata USING (c_id)
), counts AS (
    SELECT run_id, time_offset, count(*) FILTER (is_first) AS circuits FROM offsets GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY circuits DESC, time_offset) = 1 AS is_default FROM counts
