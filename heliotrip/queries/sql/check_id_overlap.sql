-- uses: ingest_circuits
WITH lefts(id_name, id, in_left) AS (
    SELECT 'c_id', c_id, true FROM readings WHERE ts IS NOT NULL
    UNION SELECT 'site_id', site_id, true FROM ingest_circuits
), rights(id_name, id, in_right) AS (
    SELECT 'c_id', c_id, true FROM circuits UNION SELECT 'site_id', site_id, true FROM sites
), ids AS (
    SELECT * FROM lefts FULL JOIN rights USING (id_name, id) WHERE id IS NOT NULL
)
SELECT id_name, count(*) FILTER (in_left AND in_right) AS shared,
       count(in_left) - shared AS left_only, count(in_right) - shared AS right_only, shared >= 10 AS passed
FROM (VALUES ('c_id'), ('site_id')) names(id_name) LEFT JOIN ids USING (id_name)
GROUP BY id_name
