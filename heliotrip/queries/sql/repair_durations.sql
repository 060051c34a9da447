-- uses: dedupe_readings
SELECT c_id, ts, d_key,
       if(d_key NOT IN (30, 60) AND epoch(ts) - lag(epoch(ts)) OVER history = 5, 5, d_key) AS d, e, v, f
FROM dedupe_readings
WINDOW history AS (PARTITION BY c_id, d_key IN (30, 60) ORDER BY ts, d_key)
