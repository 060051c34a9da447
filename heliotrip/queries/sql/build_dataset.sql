-- uses: dedupe_readings
WITH counts(table_name, rows_read, keyed, rows_stored) AS (
    SELECT 'readings', count(*), count(c_id) FILTER (ts IS NOT NULL), (SELECT count(*) FROM dedupe_readings)
    FROM readings
    UNION ALL SELECT 'circuits', count(*), count(c_id), count(DISTINCT c_id) FROM circuits
    UNION ALL SELECT 'sites', count(*), count(site_id), count(site_id) FROM sites
    UNION ALL SELECT 'postcodes', count(*), count(postcode), count(DISTINCT postcode) FROM postcodes
    UNION ALL SELECT 'manufacturer_map', count(*), count(source_name), count(DISTINCT source_name)
    FROM manufacturer_map
)
SELECT table_name, rows_read, rows_read - keyed AS rows_rejected, keyed - rows_stored AS rows_replaced, rows_stored
FROM counts
