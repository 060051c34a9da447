-- uses: analyse_event, merged_analyse_event
SELECT run_id, c_id,
       CASE WHEN o.variant IS NULL THEN 'added'
            WHEN n.variant IS NULL THEN 'removed'
            WHEN o.response_category IS DISTINCT FROM n.response_category
              OR o.compliance_status IS DISTINCT FROM n.compliance_status
              OR o.reconnection_compliance_status IS DISTINCT FROM n.reconnection_compliance_status THEN 'regraded'
            ELSE 'same' END AS change,
       o.max_power AS old_max_power, n.max_power,
       o.response_category AS old_response_category, n.response_category,
       o.compliance_status AS old_compliance_status, n.compliance_status,
       o.reconnection_compliance_status AS old_reconnection_compliance_status, n.reconnection_compliance_status
FROM analyse_event o FULL JOIN merged_analyse_event n USING (run_id, c_id)
