-- uses: upscale_power, raw_normalised, raw_responses
WITH fleet AS (
    SELECT run_id, ts, standard_version, 'raw-' || standard_version AS series, coalesce(sum(power_kw), 0) AS power_kw
    FROM upscale_power JOIN event_runs USING (run_id) WHERE s_state = region GROUP BY 1, 2, 3
), means AS (
    SELECT run_id, ts, standard_version,
           avg(c_id_norm_power) FILTER (response_category IS DISTINCT FROM '5 Off at t0') AS c_id_norm_power,
           avg(v) AS voltage, avg(f) AS frequency
    FROM raw_normalised JOIN raw_responses USING (run_id, c_id) GROUP BY ALL
)
SELECT * FROM fleet JOIN means USING (run_id, ts, standard_version)
