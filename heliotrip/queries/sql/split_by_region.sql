WITH pairs AS (SELECT DISTINCT c_id, s_state FROM circuits LEFT JOIN sites USING (site_id))
SELECT s_state, count(*) AS row_count, count(DISTINCT c_id) AS circuits,
       (SELECT count(*) FROM readings) AS rows_before, (sum(count(*)) OVER ())::BIGINT AS rows_after
FROM readings LEFT JOIN pairs USING (c_id)
GROUP BY s_state
