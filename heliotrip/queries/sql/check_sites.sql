WITH known AS (SELECT * FROM sites WHERE site_id IS NOT NULL)
SELECT site_id, 'unknown state' AS rule, count(*) AS violations FROM known
WHERE s_state IS NULL OR s_state NOT IN ('NSW', 'QLD', 'VIC', 'TAS', 'SA', 'WA', 'ACT') GROUP BY site_id
UNION ALL
SELECT site_id, 'missing ac', count(*) FROM known WHERE ac IS NULL OR NOT isfinite(ac) GROUP BY site_id
UNION ALL
SELECT site_id, 'several states', count(*) FROM (SELECT DISTINCT site_id, s_state FROM known)
GROUP BY site_id HAVING count(*) > 1
UNION ALL
SELECT site_id, 'several postcodes', count(*) FROM (SELECT DISTINCT site_id, s_postcode FROM known)
GROUP BY site_id HAVING count(*) > 1
