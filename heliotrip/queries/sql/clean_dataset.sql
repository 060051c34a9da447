-- uses: circuit_cleaning_report, site_cleaning_report, repair_durations
SELECT c_id, site_id, con_type, polarity, con_type_changed, polarity_changed, manufacturer, ac, dc,
       change_ac, change_dc, count(*) AS readings, count(*) FILTER (d <> d_key) AS readings_repaired
FROM circuit_cleaning_report JOIN site_cleaning_report USING (site_id) JOIN repair_durations USING (c_id)
GROUP BY ALL
