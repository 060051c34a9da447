-- uses: clean_summary, check_event_window
SELECT * FROM clean_summary WHERE run_id IN (SELECT run_id FROM check_event_window WHERE passed)
