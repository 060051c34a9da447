WITH instants AS (
    SELECT DISTINCT c_id, ts FROM readings WHERE c_id IS NOT NULL AND ts IS NOT NULL
), gaps AS (
    SELECT *, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY c_id ORDER BY ts) AS gap FROM instants
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY c_id ORDER BY ts) AS session FROM gaps
)
SELECT c_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS instants FROM numbered GROUP BY c_id, session
