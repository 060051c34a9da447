-- uses: dedupe_readings
SELECT count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT ts FROM dedupe_readings GROUP BY ts ORDER BY count(*) DESC, ts LIMIT 1) AS commonest_ts,
       (SELECT count(DISTINCT s_postcode) FROM sites) AS postcodes,
       (SELECT count(DISTINCT manufacturer) FROM sites) AS manufacturers,
       (SELECT count(DISTINCT model) FROM sites) AS models,
       (SELECT count(DISTINCT site_id) FROM sites) AS sites,
       (SELECT count(DISTINCT c_id) FROM circuits) AS circuits
FROM dedupe_readings
