-- uses: repair_durations, circuit_cleaning_report
SELECT * FROM repair_durations
WHERE c_id IN (SELECT c_id FROM circuit_cleaning_report WHERE con_type_changed = 1 OR polarity_changed = 1)
