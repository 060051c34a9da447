-- uses: droop_compliance, reconnection_summary
WITH verdicts AS (
    SELECT run_id, c_id, field, last(new_value ORDER BY edit_id) AS manual_label
    FROM analyst_edits WHERE field IN ('manual_droop_compliance', 'manual_reconnect_compliance') GROUP BY ALL
)
SELECT run_id, field, manual_label,
       coalesce(if(field = 'manual_droop_compliance', compliance_status, reconnection_compliance_status), 'NA')
           AS automatic_label,
       count(*) AS circuits
FROM verdicts JOIN droop_compliance USING (run_id, c_id) LEFT JOIN reconnection_summary USING (run_id, c_id)
WHERE manual_label <> 'Not set'
GROUP BY ALL
