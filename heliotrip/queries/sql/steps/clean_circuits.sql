-- uses: circuit_cleaning_report
SELECT 'clean' AS variant, c_id, site_id, con_type, polarity,
       'Not set' AS manual_droop_compliance, 'Not set' AS manual_reconnect_compliance
FROM circuit_cleaning_report
