-- uses: repair_durations
SELECT * FROM repair_durations WHERE c_id IN (SELECT c_id FROM analyst_edits)
