-- uses: postcode_disconnections
WITH RECURSIVE hit AS (
    SELECT * FROM postcode_disconnections WHERE lat IS NOT NULL AND 4 * num_disconnects >= system_count
), links AS (
    SELECT run_id, a.s_postcode AS here, b.s_postcode AS there
    FROM hit a JOIN hit b USING (run_id)
    WHERE 2 * 6378.137 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2)) < 10
), reached(run_id, s_postcode, here) AS (
    SELECT run_id, s_postcode, s_postcode FROM hit
    UNION SELECT run_id, s_postcode, there FROM reached JOIN links USING (run_id, here)
)
SELECT r.run_id, r.s_postcode, min(here) AS area_id, count(*) AS area_postcodes,
       sum(system_count)::BIGINT AS area_circuits, sum(num_disconnects)::BIGINT AS area_disconnects
FROM reached r JOIN hit ON hit.run_id = r.run_id AND hit.s_postcode = here
GROUP BY ALL
