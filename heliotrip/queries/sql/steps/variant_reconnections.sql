-- uses: variant_ramps, variant_milestones, variant_responses
WITH spans AS (
    SELECT *, ts >= t_off AND (t_on IS NULL OR ts <= if(t_lim < t_on, t_lim, t_on)) AS in_span
    FROM variant_ramps LEFT JOIN variant_milestones USING (run_id, c_id)
)
SELECT run_id, c_id, x0 AS pre_event_norm_power, reconnection_time, max(ramp_rate) FILTER (in_span) AS max_ramp_rate,
       if(t_off IS NULL, NULL,
          coalesce(sum(ramp_rate * (d / 60) ORDER BY ts) FILTER (in_span AND ramp_rate > 0.333), 0))
           AS ramp_above_threshold,
       CASE WHEN NOT disconnected THEN NULL
            WHEN ramp_above_threshold IS NULL THEN 'Cannot be set'
            WHEN ramp_above_threshold < 0.125 THEN 'Compliant'
            WHEN ramp_above_threshold > 0.25 THEN 'Non Compliant'
            ELSE 'Unsure' END AS reconnection_compliance_status
FROM spans JOIN variant_responses USING (run_id, c_id)
GROUP BY run_id, c_id, x0, t_off, reconnection_time, disconnected
