-- uses: run_curves, downsample_response, variant_normalised, variant_responses
WITH spans AS (
    SELECT run_id, epoch(min(ts)) AS first_second, epoch(max(ts)) AS last_second FROM run_curves GROUP BY run_id
), assessed AS (
    SELECT run_id, time_group AS ts, norm_power, epoch(time_group) <= first_second + 120 AS early
    FROM downsample_response JOIN spans USING (run_id)
    WHERE epoch(time_group) BETWEEN first_second + 60 AND last_second - 60
), margins AS (
    SELECT *, (1 - c_id_norm_power) - (1 - norm_power) * (threshold_pct / 100) AS margin
    FROM (SELECT run_id, c_id, early, c_id_norm_power, norm_power, unnest(range(10, 101, 10)) AS threshold_pct
          FROM variant_normalised LEFT JOIN assessed USING (run_id, ts))
)
SELECT run_id, c_id, threshold_pct::INTEGER AS threshold_pct,
       CASE WHEN run_id NOT IN (SELECT run_id FROM spans) THEN 'Undefined'
            WHEN response_category = 'UFLS Dropout' THEN 'UFLS Dropout'
            WHEN response_category = '5 Off at t0' THEN 'Off at t0'
            WHEN response_category = '6 Not enough data' THEN 'Not enough data'
            WHEN disconnected AND run_id NOT IN (SELECT run_id FROM assessed WHERE early AND norm_power <= 0.05)
                THEN 'Disconnect/Drop to Zero'
            WHEN count(*) FILTER (early) = 0 OR count(margin) < count(early) THEN NULL
            WHEN bool_and(margin >= 0) THEN 'Compliant'
            WHEN bool_or(early AND margin >= 0) THEN 'Non-compliant Responding'
            ELSE 'Non-compliant' END AS compliance_status
FROM margins JOIN variant_responses USING (run_id, c_id)
GROUP BY run_id, c_id, threshold_pct, response_category, disconnected
