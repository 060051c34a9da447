-- uses: raw_sample, clean_sample, check_event_window
SELECT run_id, if(r.variant IS NULL, 'Absent', coalesce(r.response_category, 'NA')) AS raw_category,
       if(c.variant IS NULL, 'Absent', coalesce(c.response_category, 'NA')) AS clean_category, count(*) AS circuits
FROM raw_sample r FULL JOIN clean_sample c USING (run_id, c_id)
WHERE run_id IN (SELECT run_id FROM check_event_window WHERE passed)
GROUP BY ALL
