-- uses: ingest_frequency
WITH marked AS (
    SELECT run_id, ts, f, max(f) OVER (PARTITION BY run_id ORDER BY epoch(ts) RANGE 59 PRECEDING) <= 50.15 AS calm
    FROM ingest_frequency JOIN event_runs USING (region) WHERE ts BETWEEN load_start AND load_end
), stretches AS (
    SELECT *, sum(calm::INTEGER) OVER (PARTITION BY run_id ORDER BY ts) - calm::INTEGER AS stretch FROM marked
), inside AS (
    SELECT *, min(ts) FILTER (f >= 50.25) OVER (PARTITION BY run_id, stretch) AS opened_at
    FROM stretches QUALIFY ts >= opened_at
)
SELECT run_id, ts, f,
       greatest(0, min(if(ts = opened_at, 1, 1 - (f - 50.25) / 1.75)) OVER (PARTITION BY run_id, stretch ORDER BY ts))
           AS norm_power
FROM inside
