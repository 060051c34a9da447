SELECT c_id, site_id, con_type, polarity,
       'Not set' AS manual_droop_compliance, 'Not set' AS manual_reconnect_compliance
FROM circuits
WHERE c_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c_id ORDER BY src_order DESC) = 1
