-- uses: raw_normalised, raw_responses
SELECT run_id, ts, standard_version, size_group, 'raw-' || standard_version || '-' || size_group AS series,
       coalesce(sum(power_kw), 0) AS power_kw,
       avg(c_id_norm_power) FILTER (response_category IS DISTINCT FROM '5 Off at t0') AS c_id_norm_power,
       avg(v) AS voltage, avg(f) AS frequency
FROM raw_normalised JOIN raw_responses USING (run_id, c_id)
GROUP BY run_id, ts, standard_version, size_group
