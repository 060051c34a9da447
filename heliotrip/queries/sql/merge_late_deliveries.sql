-- uses: dedupe_readings, ingest_reading_files
WITH late AS (
    SELECT * FROM ingest_reading_files
    QUALIFY row_number() OVER (PARTITION BY c_id, ts, d_key ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT c_id, ts, d_key,
       if(d_key NOT IN (30, 60) AND epoch(ts) - lag(epoch(ts)) OVER history = 5, 5, d_key) AS d,
       if(file_id IS NULL, s.e, late.e) AS e, if(file_id IS NULL, s.v, late.v) AS v,
       if(file_id IS NULL, s.f, late.f) AS f,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN src_order IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM dedupe_readings s FULL JOIN late USING (c_id, ts, d_key)
WINDOW history AS (PARTITION BY c_id, d_key IN (30, 60) ORDER BY ts, d_key)
