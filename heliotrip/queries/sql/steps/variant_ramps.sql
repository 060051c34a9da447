-- uses: variant_normalised
SELECT run_id, c_id, ts, d, elapsed, c_id_daily_norm_power AS x, pre_event_norm_power AS x0,
       (x - lag(x) OVER trace) / ((elapsed - lag(elapsed) OVER trace) / 60) AS ramp_rate
FROM variant_normalised
WHERE elapsed >= 0
WINDOW trace AS (PARTITION BY run_id, c_id ORDER BY ts)
