-- uses: capacity_by_manufacturer
SELECT run_id, standard_version, manufacturer, max(date) AS as_of,
       last(standard_capacity ORDER BY date) AS registry_capacity
FROM event_runs JOIN capacity_by_manufacturer ON s_state = region
WHERE date <= (make_timestamp(epoch_us(load_start)) + INTERVAL 10 HOUR)::DATE
GROUP BY ALL
