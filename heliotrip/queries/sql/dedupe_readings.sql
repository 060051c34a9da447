SELECT c_id, ts, coalesce(d, 0) AS d_key,
       if(isfinite(e), e, NULL) AS e, if(isfinite(v), v, NULL) AS v, if(isfinite(f), f, NULL) AS f, src_order
FROM readings
WHERE c_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c_id, ts, coalesce(d, 0) ORDER BY src_order DESC) = 1
