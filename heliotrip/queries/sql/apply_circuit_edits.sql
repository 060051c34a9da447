-- uses: raw_circuits, clean_circuits, judged_edits
WITH latest AS (
    SELECT if(target = 'circuits_raw', 'raw', 'clean') AS variant, c_id, field,
           last(new_value ORDER BY edit_id) AS new_value
    FROM judged_edits WHERE target IN ('circuits_raw', 'circuits_cleaned') AND fits GROUP BY ALL
), edited AS (
    SELECT variant, c_id, list(field) AS fields, map_from_entries(list((field, new_value))) AS cells
    FROM latest GROUP BY variant, c_id
)
SELECT variant, c_id, site_id,
       if('con_type' IN fields, cells['con_type'], con_type) AS con_type,
       if('polarity' IN fields, cells['polarity']::INTEGER, polarity) AS polarity,
       if('manual_droop_compliance' IN fields, cells['manual_droop_compliance'], manual_droop_compliance)
           AS manual_droop_compliance,
       if('manual_reconnect_compliance' IN fields, cells['manual_reconnect_compliance'], manual_reconnect_compliance)
           AS manual_reconnect_compliance,
       coalesce(len(fields), 0)::INTEGER AS cells_edited
FROM (FROM raw_circuits UNION ALL FROM clean_circuits) LEFT JOIN edited USING (variant, c_id)
