-- uses: variant_ramps
WITH trips AS (
    SELECT run_id, c_id, max(ts) AS t_off FROM variant_ramps WHERE elapsed > 0 AND x < x0 * 0.05 GROUP BY ALL
), changes AS (
    SELECT *, ramp_rate - lag(ramp_rate) OVER (PARTITION BY run_id, c_id ORDER BY ts) AS change FROM variant_ramps
)
SELECT run_id, c_id, t_off, min(ts) FILTER (ts > t_off AND x > x0 * 0.95) AS t_on,
       min(ts) FILTER (ts > t_off AND change < -0.1) AS t_lim, (epoch(t_on) - epoch(t_off)) / 60 AS reconnection_time
FROM trips JOIN changes USING (run_id, c_id)
GROUP BY run_id, c_id, t_off
